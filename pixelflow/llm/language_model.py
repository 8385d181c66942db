"""A hierarchical Pitman-Yor language model of a corpus, and the log probability of its texts.

Every token is drawn from the restaurant of the word before it, and every word has one of its own.
The restaurants of the most frequent words hang directly below the restaurant of words without
context, whose parent is even over the known words and one class for all unknown ones. Those of the
other words have a level between: groups of words, by their hash, whose number grows with the
corpus. The restaurant of such a word has no discount, so its seating doesn't matter: the counts of
the word and of its pairs with the next ones say all, and they are added up where texts are scored.

Seatings are sampled by Gibbs sweeps. Given the restaurants' totals after the last sweep, words
are independent of each other, so each task reseats the customers of its own words and only the
totals (a few numbers per restaurant) pass through the driver. Draws are functions of word,
sweep and customer: a task that runs again gets the same seating, and no seating is stored.

Words are dealt over many parts by their hash. A task that reads texts gathers a block of them and
sends each part one row with all tokens that it has to answer for, so a token takes a few bytes
on its way; each part sends one row of sums per text back to the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm.counting import count_keys, counted
from pixelflow.llm.storage import staged
from pixelflow.llm.words import TextSlice, mix, text_slices, words
from pixelflow.sources.tables import read_table

#: Context restaurants of a small corpus. There are twice as many for every 16 times as much text
#: from 8 GB on, so that each still seats many customers.
LEAST_CONTEXT_BITS = 8
END = 1

#: Parts that words are dealt over: at least so many, and one for each so many bytes of text.
LEAST_PARTS, PART_BYTES = 128, 1 << 23
#: Tokens that a task gathers before it deals them over the parts.
BLOCK_TOKENS = 1 << 20

PAIR_STRENGTH = 10.0  # of the restaurants of single words below a group
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.8, 10.0
WORD_DISCOUNT, WORD_STRENGTH = 0.75, 10.0
SWEEPS, AVERAGED = 5, 3

#: Probabilities (word, context) of the most frequent words that every task holds; the others meet
#: their documents in the parts.
HELD_PROBABILITIES = 1 << 22
#: Codes from here on are word numbers, those below are places among the held words.
NUMBERS = 1 << 56

#: Sums over tokens of a text, as they are sent.
SUMS = {"known": np.int32, "base": np.float64, "log": np.float32}
LEXICON = "part int, words binary, sizes binary, contexts binary, counts binary"


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


@dataclass
class Contexts:
    """Numbers of context restaurants: 0 for the start of a text, then one for each frequent word,
    then the groups of the other words."""

    bits: int
    frequent: np.ndarray  # sorted word numbers
    parts: int

    @property
    def size(self) -> int:
        return 1 << self.bits

    def after(self, before: np.ndarray) -> np.ndarray:
        """The context that each word opens for the next one; 0 stands for no word."""
        own, at = found_in(self.frequent, before)
        first = len(self.frequent) + 1
        shared = first + (mix(before.astype(np.uint64)) % np.uint64(self.size - first)).astype(np.int64)
        return np.where(before == 0, 0, np.where(own, at + 1, shared))

    def grouped(self, context: np.ndarray) -> np.ndarray:
        return context > len(self.frequent)

    def dealt(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(order, parts, edges): entries edges[i] to edges[i + 1] in that order belong to parts[i].

        Equal numbers stand together.
        """
        spread_out = mix(numbers.astype(np.uint64))
        order = np.argsort(spread_out, kind="stable")
        part = ((spread_out[order] >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int32)
        edges = np.flatnonzero(np.diff(part, prepend=-1))
        return order, part[edges], np.append(edges, len(part))


def found_in(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the sorted known ones, and its place there."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def tokens_of(part: TextSlice, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of a slice, one end after each text, and the row of each token.

    A word number leaves room for a context of so many bits in a positive 64-bit key.
    """
    found = words(part)
    tokens = np.full(len(found.hash) + part.rows, END, np.int64)
    tokens[np.arange(len(found.hash)) + found.row] = found.hash >> np.uint64(bits + 1)
    return tokens, np.repeat(np.arange(part.rows), np.bincount(found.row, minlength=part.rows) + 1)


def words_before(tokens: np.ndarray, row: np.ndarray) -> np.ndarray:
    return np.where(np.diff(row, prepend=-1) > 0, 0, np.append(0, tokens[:-1]))


def choose_contexts(docs: DataFrame) -> Contexts:
    """As many contexts as the corpus has room for; half of them belong to its most frequent words."""
    size = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
    bits = max(LEAST_CONTEXT_BITS, LEAST_CONTEXT_BITS + (size.bit_length() - 30) // 4)
    seen = count_keys(docs, lambda part: tokens_of(part, bits)[0], most_frequent=8 << bits)
    top = seen.filter(F.col("key") != END).groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key")
    frequent = np.sort(np.array([row.key for row in top.limit(1 << (bits - 1)).collect()], np.int64))
    return Contexts(bits, frequent, max(LEAST_PARTS, size // PART_BYTES))


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables that each word's customers take when they are seated anew, one after the other.

    `new_table` is the weight of a table of its own against the customers seated before. Once
    many customers sit, the next ones are drawn in small groups with the same chance.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = 1
    live = np.flatnonzero(customers > 1)
    while len(live):
        group = max(1, seated // 16)
        chance = new_table[live] / (new_table[live] + seated - discount * tables[live])
        draw = (mix(seeds[live] + np.uint64(seated)) >> np.uint64(11)) * 2.0**-53
        tables[live] += np.floor(np.minimum(group, customers[live] - seated) * chance + draw)
        seated += group
        live = live[customers[live] > seated]
    return tables


@dataclass
class Totals:
    """Customers and tables of every context restaurant and of the shared one after a sweep."""

    customers: np.ndarray
    tables: np.ndarray
    word_customers: float
    word_tables: float
    known_words: float

    def context_new(self) -> np.ndarray:
        return CONTEXT_STRENGTH + CONTEXT_DISCOUNT * self.tables

    def backoff(self) -> np.ndarray:
        """Weight of the shared restaurant in each context."""
        return self.context_new() / (CONTEXT_STRENGTH + self.customers)

    def word_probability(self, customers: np.ndarray | float, tables: np.ndarray | float) -> np.ndarray | float:
        own = customers - WORD_DISCOUNT * tables
        new = (WORD_STRENGTH + WORD_DISCOUNT * self.word_tables) / (self.known_words + 1)
        return (own + new) / (WORD_STRENGTH + self.word_customers)


@dataclass
class Entries:
    """The words of a part of the lexicon, and each one's contexts with their counts."""

    words: np.ndarray  # sorted word numbers
    word: np.ndarray  # place in `words` of each pair of word and context
    context: np.ndarray
    n: np.ndarray

    @staticmethod
    def read(row: dict[str, pa.Scalar]) -> Entries:
        sizes = unpacked(row["sizes"], np.int32)
        word = np.repeat(np.arange(len(sizes)), sizes)
        return Entries(unpacked(row["words"], np.int64), word, unpacked(row["contexts"], np.int32), unpacked(row["counts"], np.int64))

    @staticmethod
    def of_keys(keys: np.ndarray, n: np.ndarray, bits: int) -> Entries:
        """From sorted keys, each a word number and a context of so many bits."""
        numbers, word = np.unique(keys >> bits, return_inverse=True)
        return Entries(numbers, word, (keys & ((1 << bits) - 1)).astype(np.int32), n)

    def keys(self, bits: int) -> np.ndarray:
        return self.words[self.word] << bits | self.context

    def row(self, part: int) -> dict:
        sizes = np.bincount(self.word, minlength=len(self.words)).astype(np.int32)
        columns = {"words": self.words, "sizes": sizes, "contexts": self.context, "counts": self.n}
        return {"part": part} | {name: packed(values) for name, values in columns.items()}

    def counts(self) -> np.ndarray:
        return np.bincount(self.word, weights=self.n, minlength=len(self.words)).astype(np.int64)

    def only(self, chosen: np.ndarray) -> Entries:
        """Those of some words, given as a mask."""
        kept = chosen[self.word]
        return Entries(self.words[chosen], (np.cumsum(chosen) - 1)[self.word[kept]], self.context[kept], self.n[kept])


NO_ENTRIES = Entries(*(np.empty(0, np.int64) for _ in range(4)))


def rows_of(table: pa.RecordBatch | pa.Table) -> Iterator[dict[str, pa.Scalar]]:
    for i in range(table.num_rows):
        yield {name: table.column(name)[i] for name in table.schema.names}


def entries_in(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    """The entries of lexicon rows, some parts at a time, whose words are not in order."""

    def joined() -> Entries:
        first = np.cumsum([0, *(len(e.words) for e in held)])
        word = np.concatenate([e.word + start for e, start in zip(held, first)])
        return Entries(*(np.concatenate(c) for c in ([e.words for e in held], [word], [e.context for e in held], [e.n for e in held])))

    held: list[Entries] = []
    for row in (row for batch in batches for row in rows_of(batch)):
        held.append(Entries.read(row))
        if sum(len(e.n) for e in held) >= BLOCK_TOKENS:
            yield joined()
            held = []
    if held:
        yield joined()


def seatings(entries: Entries, history: list[Totals]) -> Iterator[tuple]:
    """(context tables, word customers, word tables) after each sweep that follows a total of `history`."""
    size = len(entries.words)
    many = np.flatnonzero(entries.n > 1)  # the others have one table each
    word, context, n = entries.word[many], entries.context[many], entries.n[many]
    word_seeds = mix(entries.words.astype(np.uint64))
    seeds = mix(word_seeds[word] + context.astype(np.uint64))
    customers, tables = np.bincount(entries.word, minlength=size).astype(np.float64), np.ones(size)
    single = customers - np.bincount(word, minlength=size)
    at_tables = np.ones(len(entries.n))
    for sweep, totals in enumerate(history):
        salt = np.uint64((sweep + 1) << 40)
        parent = totals.word_probability(customers, tables)
        at_tables[many] = seat(n, totals.context_new()[context] * parent[word], CONTEXT_DISCOUNT, seeds + salt)
        customers = single + np.bincount(word, weights=at_tables[many], minlength=size)
        even = (WORD_STRENGTH + WORD_DISCOUNT * totals.word_tables) / (totals.known_words + 1)
        tables = seat(customers.astype(np.int64), np.full(size, even), WORD_DISCOUNT, word_seeds + salt)
        yield at_tables, customers, tables


def build_lexicon(docs: DataFrame, contexts: Contexts) -> DataFrame:
    """One row of `Entries` for each part, with every distinct word of `docs`; written once."""
    bits = contexts.bits

    def keys_of(part: TextSlice) -> np.ndarray:
        tokens, row = tokens_of(part, bits)
        return tokens << bits | contexts.after(words_before(tokens, row))

    def dealt(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        order, parts, edges = contexts.dealt(keys >> bits)
        places = (np.sort(order[a:b]) for a, b in zip(edges, edges[1:]))
        return pa.RecordBatch.from_pylist([Entries.of_keys(keys[at], n[at], bits).row(part) for part, at in zip(parts.tolist(), places)], rows)

    def merge(part: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        found = [Entries.read(row) for row in rows_of(table)]
        keys, n = counted(np.concatenate([e.keys(bits) for e in found]), np.concatenate([e.n for e in found]))
        return pa.Table.from_pylist([Entries.of_keys(keys, n, bits).row(part[0].as_py())], rows)

    rows = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("words", "sizes", "contexts", "counts"))])
    counts = count_keys(docs, keys_of, form=dealt, schema=LEXICON)
    return staged(counts.groupBy("part").applyInArrow(merge, LEXICON), "lexicon")


def sample_totals(lexicon: DataFrame, contexts: int, sweeps: int = SWEEPS) -> list[Totals]:
    """The restaurants' totals before the first sweep and after each one."""
    history: list[Totals] = []

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * contexts + 3)
        for entries in entries_in(batches):
            at_tables, tables = np.ones(len(entries.n)), np.ones(len(entries.words))
            customers = np.bincount(entries.word).astype(np.float64)
            for at_tables, customers, tables in seatings(entries, history):
                pass
            sums[:contexts] += np.bincount(entries.context, weights=entries.n, minlength=contexts)
            sums[contexts:-3] += np.bincount(entries.context, weights=at_tables, minlength=contexts)
            sums[-3:] += customers.sum(), tables.sum(), len(entries.words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "total"])

    for _ in range(sweeps + 1):
        rows = lexicon.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros(2 * contexts + 3)
        for row in rows:
            sums[row.place] = row.total
        history = [*history, Totals(sums[:contexts], sums[contexts:-3], *sums[-3:].tolist())]
    return history


def predicted(entries: Entries, history: list[Totals]) -> tuple[np.ndarray, np.ndarray]:
    """(own, shared): the averaged predictive probability of every word.

    In context c it is that of `own` (0 if the word has no such entry) plus, for each averaged
    sweep, the weight of the shared restaurant in c times shared[word, sweep].
    """
    own, shared = np.zeros(len(entries.n)), []
    for after, (at_tables, customers, tables) in zip(history[1:], seatings(entries, history[:-1])):
        if len(history) - 1 - AVERAGED <= len(shared):
            own += (entries.n - CONTEXT_DISCOUNT * at_tables) / (CONTEXT_STRENGTH + after.customers[entries.context]) / AVERAGED
        shared.append(after.word_probability(customers, tables))
    return own, np.stack(shared[-AVERAGED:], axis=1)


def held_words(lexicon: DataFrame, history: list[Totals], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted word numbers, counts and log10 probabilities by context of the most frequent words.

    At most HELD_PROBABILITIES are held; the least count among them follows from a histogram.
    """

    def buckets(entries: Entries) -> np.ndarray:
        return np.floor(np.log(entries.counts()) * 20).astype(np.int64)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in entries_in(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in counted(buckets(entries))], ["bucket", "n"])

    least, held = None, 0
    seen = lexicon.mapInArrow(histogram, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sorted(seen.collect(), key=lambda r: -r.bucket):
        held += row.n
        if held * weights.shape[1] > HELD_PROBABILITIES:
            break
        least = row.bucket

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in entries_in(batches):
            entries = entries.only(buckets(entries) >= least)
            if len(entries.words):
                own, shared = predicted(entries, history)
                dense = shared @ weights
                dense[entries.word, entries.context] += own
                values = [entries.words, entries.counts(), np.log10(dense).astype(np.float32)]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values], ["word", "n", "dense"])

    if least is None:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, weights.shape[1]), np.float32)
    parts = lexicon.mapInArrow(pack, "word binary, n binary, dense binary").collect()
    word = np.frombuffer(b"".join(p.word for p in parts), np.int64)
    order = np.argsort(word)
    n = np.frombuffer(b"".join(p.n for p in parts), np.int64)
    dense = np.frombuffer(b"".join(p.dense for p in parts), np.float32).reshape(-1, weights.shape[1])
    return word[order], n[order], dense[order]


@dataclass
class Model:
    """What every task needs to score tokens."""

    contexts: Contexts
    history: list[Totals]
    weights: np.ndarray  # of the shared restaurant, by averaged sweep and context
    held: tuple[np.ndarray, np.ndarray, np.ndarray]

    @property
    def smoothed(self) -> float:
        return self.history[-1].customers.sum() + 0.1 * (self.history[-1].known_words + 1)

    def base(self, n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.1) / self.smoothed)

    def lead(self, tokens: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a word of a group takes from the probability of the word after it."""
        grouped = (tokens != END) & ~found_in(self.contexts.frequent, tokens)[0]
        return np.where(grouped, np.log10(PAIR_STRENGTH / (n + PAIR_STRENGTH)), 0.0)


def questions(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """For each block of texts one row with their ids and sums over the tokens that need no part,
    and for each part up to two rows with the tokens that it has to answer for.

    Where the next word is held, a pair belongs to the part of its first word (`held`), else to
    that of its second one. `keys` are the numbers of these words, each with so many (`times`)
    `others`, the codes of the pairs' other words. `texts` is twice the text's place in the block,
    plus 1 if the model learns from it.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        contexts, (held_word, held_n, held_log) = model.contexts, model.held
        name = TaskContext.get().partitionId() << 32
        gathered: list[tuple] = []

        def block() -> pa.RecordBatch:
            ids, learns, tokens, lengths = (list(parts) for parts in zip(*gathered))
            tokens, lengths, learns = np.concatenate(tokens), np.concatenate(lengths), np.concatenate(learns)
            row = np.repeat(np.arange(len(lengths)), lengths)
            before = words_before(tokens, row)
            context = contexts.after(before)
            is_held, at = found_in(held_word, tokens)
            grouped = contexts.grouped(context)
            codes = np.where(is_held, at, tokens + NUMBERS)

            known, place = np.bincount(row[is_held], minlength=len(lengths)), at[is_held]
            logs = model.lead(held_word, held_n)[place] + np.where(grouped[is_held], 0.0, held_log[place, context[is_held]])
            base, logs = (np.bincount(row[is_held], weights=v, minlength=len(lengths)) for v in (model.base(held_n)[place], logs))
            own = {"texts": np.arange(len(lengths), dtype=np.int32), "tokens": lengths}
            own |= {c: v.astype(SUMS[c]) for c, v in (("known", known), ("base", base), ("log", logs))}
            part = int(mix(np.array([name], np.uint64))[0] % np.uint64(contexts.parts))
            rows = [{"part": part, "block": name, "ids": pa.concat_arrays(ids).to_pylist()} | {c: packed(v) for c, v in own.items()}]

            codes_before = np.where(before == 0, NUMBERS, np.append(0, codes[:-1]))
            marked = (2 * row + learns[row]).astype(np.int32)
            for first, chosen, key, other in ((False, ~is_held, tokens, codes_before), (True, is_held & grouped, before, codes)):
                chosen = np.flatnonzero(chosen)
                order, parts, edges = contexts.dealt(key[chosen])
                order = chosen[order]
                for part, a, b in zip(parts.tolist(), edges, edges[1:]):
                    keys = key[order[a:b]]
                    starts = np.flatnonzero(np.diff(keys, prepend=-1))
                    columns = {"keys": keys[starts], "times": np.diff(np.append(starts, b - a)).astype(np.int32)}
                    columns |= {"others": other[order[a:b]], "texts": marked[order[a:b]]}
                    rows.append({"part": part, "block": name, "held": first} | {c: packed(v) for c, v in columns.items()})
            kinds = [pa.int32(), pa.int64(), pa.list_(ids[0].type), pa.bool_()]
            return pa.RecordBatch.from_pylist(rows, pa.schema([*zip(names, kinds), *((c, pa.binary()) for c in names[4:])]))

        for batch in batches:
            learns = batch.column(2).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1)):
                tokens, row = tokens_of(part, contexts.bits)
                inside = slice(part.first, part.first + part.rows)
                gathered.append((batch.column(0)[inside], learns[inside], tokens, np.bincount(row, minlength=part.rows)))
                if sum(len(g[2]) for g in gathered) >= BLOCK_TOKENS:
                    yield block()
                    name, gathered = name + 1, []
        if gathered:
            yield block()

    names = ["part", "block", "ids", "held", "tokens", "known", "base", "log", "keys", "times", "others", "texts"]
    binary = ", ".join(f"{c} binary" for c in names[4:])
    return texts.mapInArrow(ask, f"part int, block long, ids array<{kind}>, held boolean, {binary}")


def answers(asked: DataFrame, lexicon: DataFrame, shared: Broadcast) -> DataFrame:
    """Sums over the tokens of each part, by block and text, beside the blocks' own rows.

    `texts` are places in the block.
    """

    def gathered(rows: list[dict[str, pa.Scalar]]) -> tuple[np.ndarray, ...]:
        """(key, other, learned, text) of every token; `text` has the row's place in its upper half."""
        keys, others, learned, texts = [], [], [], []
        for place, row in enumerate(rows):
            text = unpacked(row["texts"], np.int32)
            keys.append(np.repeat(unpacked(row["keys"], np.int64), unpacked(row["times"], np.int32)))
            others.append(unpacked(row["others"], np.int64))
            learned.append(text & 1)
            texts.append((text >> 1) + (np.int64(place) << 32))
        return tuple(map(np.concatenate, (keys, others, learned, texts)))

    def of_held(model: Model, before: np.ndarray, place: np.ndarray, pairs: np.ndarray) -> dict[str, np.ndarray]:
        chance = 10.0 ** model.held[2][place, model.contexts.after(before)]
        return {"log": np.log10(chance + pairs / PAIR_STRENGTH)}

    def of_others(model: Model, entries: Entries, tokens: np.ndarray, code: np.ndarray, pairs: np.ndarray) -> dict[str, np.ndarray]:
        held_word, bits = model.held[0], model.contexts.bits
        before = code - NUMBERS
        before[code < NUMBERS] = held_word[code[code < NUMBERS]]
        context = model.contexts.after(before)
        known, at = found_in(entries.words, tokens)
        n, by_sweep = np.zeros(len(tokens)), np.empty((len(tokens), AVERAGED))
        by_sweep[:] = [totals.word_probability(0, 0) for totals in model.history[-AVERAGED:]]
        own = np.zeros(len(tokens))
        if known.any():
            of_pairs, of_words = predicted(entries, model.history)
            n[known], by_sweep[known] = entries.counts()[at[known]], of_words[at[known]]
            listed, entry = found_in(entries.word << bits | entries.context, at << bits | context)
            own = np.where(known & listed, of_pairs[entry], 0.0)
        chance = own + (by_sweep * model.weights.T[context]).sum(axis=1)
        chance += np.where(model.contexts.grouped(context), pairs, 0) / PAIR_STRENGTH
        return {"known": known, "base": model.base(n), "log": np.log10(chance) + model.lead(tokens, n)}

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        model: Model = shared.value
        own = asked.filter(asked["ids"].is_valid()).select(names)
        found = []
        for held in (False, True):
            rows = list(rows_of(asked.filter(pc.equal(asked["held"], held))))
            if not rows:
                continue
            key, other, learned, text = gathered(rows)
            _, pair = np.unique(mix(mix(key.astype(np.uint64)) + other.astype(np.uint64)), return_inverse=True)
            pairs = np.bincount(pair, weights=learned)[pair]
            if held:
                sums = of_held(model, key, other, pairs)
            else:
                entries = [Entries.read(row) for row in rows_of(known)] or [NO_ENTRIES]
                entries = entries[0].only(~found_in(model.held[0], entries[0].words)[0])
                sums = of_others(model, entries, key, other, pairs)
            texts, place = np.unique(text, return_inverse=True)
            sums = {c: np.bincount(place, weights=v, minlength=len(texts)).astype(SUMS[c]) for c, v in sums.items()}
            edges = np.searchsorted(texts, np.arange(len(rows) + 1) << 32)
            for row, a, b in zip(rows, edges, edges[1:]):
                columns = {"texts": texts[a:b].astype(np.int32)} | {c: v[a:b] for c, v in sums.items()}
                found.append({"block": row["block"].as_py()} | {c: packed(v) for c, v in columns.items()})
        return pa.concat_tables([own, pa.Table.from_pylist(found, own.schema)])

    names = ["block", "ids", "tokens", "known", "base", "log", "texts"]
    schema = ", ".join(f"{c} {asked.schema[c].dataType.simpleString()}" for c in names)
    return asked.groupBy("part").cogroup(lexicon.groupBy("part")).applyInArrow(answer, schema)


def added_up(answered: DataFrame) -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of each text, from the sums of all parts."""

    def add_up(table: pa.Table) -> pa.Table:
        rows = list(rows_of(table))
        block = next(row for row in rows if row["ids"].is_valid)
        ids = block["ids"].values
        sums = {c: np.zeros(len(ids)) for c in SUMS}
        for row in rows:
            texts = unpacked(row["texts"], np.int32)
            for c, kind in SUMS.items():
                if row[c].is_valid:
                    sums[c][texts] += unpacked(row[c], kind)
        columns = [ids, unpacked(block["tokens"], np.int64), sums["known"].astype(np.int64), sums["base"], sums["log"]]
        return pa.table([pa.array(c) for c in columns], ["id", "n_tokens", "n_known", "base_score", "score"])

    kind = answered.schema["ids"].dataType.elementType.simpleString()
    return answered.groupBy("block").applyInArrow(add_up, f"id {kind}, n_tokens long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The model learns from the rows for which `training` holds. Tokens are the lower-cased words
    (A-Z only) and one end per text. base_score is the log10 probability under word frequencies
    with 0.1 added to each count, score that of the Pitman-Yor model. Null and empty texts hold
    the end alone. Texts of rows that share an id are scored as one.
    """
    learns = F.coalesce(training, F.lit(False))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), learns.alias("learns"))
    learned = docs.filter(training).select(F.col(text_column).alias("text"))
    contexts = choose_contexts(learned)
    lexicon = build_lexicon(learned, contexts)
    history = sample_totals(lexicon, contexts.size)
    weights = np.stack([totals.backoff() for totals in history[-AVERAGED:]]) / AVERAGED
    model = Model(contexts, history, weights, held_words(lexicon, history, weights))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = added_up(answers(questions(texts, shared), lexicon, shared))
    return scored.groupBy(F.col("id").alias(id_column)).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(int(history[-1].customers.sum())).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that learns from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
