"""How the vocabulary of each source of a language differs from that of its other sources.

Equal texts are counted together: a text is tokenized once, with its number of copies per source
as weights. Sources are compared over the terms that one of them uses; all others have the same
share in a source, so they are counted and not visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelflow.llm.storage import staged
from pixelflow.llm.vocabulary import spread
from pixelflow.llm.words import text_slices, words
from pixelflow.sources.tables import read_table

#: Documents of its language that a term must be in.
LEAST_DOCUMENTS = 3
#: Shares of a vocabulary are whole numbers of this many parts.
PARTS = 1_000_000_000
TOP_TERMS = 200

#: Everything but letters and characters beyond ASCII ends a term.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Counts of (source, term) that a task holds before it passes them on.
HELD_COUNTS = 1 << 19


def distinct_texts(texts: DataFrame) -> DataFrame:
    """(lang, text, copies) of (lang, source, text): each text of a language once, its rows counted by source."""
    marked = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    by_source = marked.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    copies = by_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    once = marked.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return once.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, documents, n) of (lang, text, copies), in parts that are yet to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        terms: dict[int, bytes] = {}
        held: list[np.ndarray] = []  # (group, term hash, documents, occurrences)

        def merged() -> np.ndarray:
            rows = np.concatenate(held, axis=1)
            rows = rows[:, np.lexsort(rows[1::-1])]
            opens = np.flatnonzero(np.any(np.diff(rows[:2], prepend=-1) != 0, axis=0))
            return np.vstack([rows[:2, opens], np.add.reduceat(rows[2:], opens, axis=1)]) if len(opens) else rows

        def passed_on(rows: np.ndarray) -> pa.RecordBatch:
            lang, source = (pa.array([group[i] for group in groups], pa.string()).take(pa.array(rows[0])) for i in (0, 1))
            spelled = pa.array([terms[key] for key in rows[1].tolist()], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([lang, source, spelled, pa.array(rows[2]), pa.array(rows[3])], ["lang", "source", "term", "documents", "n"])

        for batch in batches:
            langs, copies = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for part in text_slices(batch.column(1)):
                found = words(part, breaks=BREAKS)
                keys, first, key = np.unique(found.hash, return_index=True, return_inverse=True)
                for number, at in zip(keys.view(np.int64).tolist(), first.tolist()):
                    if number not in terms:
                        terms[number] = part.data[found.start[at] : found.end[at]].tobytes().lower()
                in_text, times = np.unique(found.row * len(keys) + key, return_counts=True)
                row, key = np.divmod(in_text, max(len(keys), 1))
                own = copies[part.first : part.first + part.rows]
                sources = [
                    (groups.setdefault((lang, copy["source"]), len(groups)), copy["n"])
                    for lang, of_text in zip(langs[part.first :], own)
                    for copy in of_text
                ]
                group, weight = np.array(sources, np.int64).reshape(-1, 2).T
                size = np.fromiter(map(len, own), np.int64, part.rows)
                taken = spread((np.cumsum(size) - size)[row], size[row])
                key, times = np.repeat(keys.view(np.int64)[key], size[row]), np.repeat(times, size[row])
                held.append(np.stack([group[taken], key, weight[taken], weight[taken] * times]))
                if sum(rows.shape[1] for rows in held) > 2 * HELD_COUNTS:
                    held = [merged()]
                    if held[0].shape[1] > HELD_COUNTS:
                        yield passed_on(held[0])
                        held, terms = [], {}
        if held:
            yield passed_on(merged())

    return texts.mapInArrow(count, "lang string, source string, term string, documents long, n long")


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, total, counts) of the terms in enough documents; `counts` lists their sources.

    Tasks have summed their counts, so even the most frequent term comes in few rows.
    """
    summed = counts.repartition("lang", "term").groupBy("lang", "term", "source")
    summed = summed.agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    by_term = summed.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return staged(by_term.filter(F.col("documents") >= least_documents).drop("documents"), "kept_terms")


def share(n: Column, total: Column) -> Column:
    """One part, and as many as n + 1 are of `total`, rounded down."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)"), total.cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shared_terms(terms: DataFrame) -> DataFrame:
    """(lang, source, item, both): what terms that two sources share add to their divergence.

    Takes (lang, uses), where `uses` lists (source, p, p0) of a term's sources: its share there and
    that of an unused term. Each batch of terms is compared source by source and summed, so no
    pair of sources leaves a task more than once per batch.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = batch.column(1).flatten()
            size = batch.column(1).value_lengths().to_numpy()
            start = np.cumsum(size) - size
            term = np.repeat(np.arange(len(size)), size)
            langs = batch.column(0).dictionary_encode()
            names = uses.field("source").dictionary_encode()
            group = langs.indices.to_numpy()[term].astype(np.int64) * len(names.dictionary) + names.indices.to_numpy()
            p, unused = uses.field("p").to_numpy(), uses.field("p0").to_numpy()
            found = []
            for of_group in np.unique(group):
                own = np.flatnonzero(group == of_group)
                other = spread(start[term[own]], size[term[own]])
                own = np.repeat(own, size[term[own]])
                a, b, a0, b0 = p[own], p[other], unused[own], unused[other]
                more = (a - b) ** 2 // b - (a - b0) ** 2 // b0 - (a0 - b) ** 2 // b + (a0 - b0) ** 2 // b0
                items, at = np.unique(group[other], return_inverse=True)
                total = np.zeros(len(items), np.int64)
                np.add.at(total, at, more)
                found.append(np.stack([np.full(len(items), of_group), items, total])[:, items != of_group])
            if found:
                source, item, total = np.concatenate(found, axis=1)
                lang = langs.dictionary.take(pa.array(source // len(names.dictionary)))
                named = [names.dictionary.take(pa.array(g % len(names.dictionary))) for g in (source, item)]
                yield pa.RecordBatch.from_arrays([lang, *named, pa.array(total)], ["lang", "source", "item", "both"])

    compared = terms.select("lang", "uses").mapInArrow(compare, "lang string, source string, item string, both long")
    return compared.groupBy("lang", "source", "item").agg(F.sum(F.col("both").cast("decimal(38,0)")).alias("both"))


def source_divergence(
    docs: DataFrame,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's vocabulary is from that of others.

    Terms are lower-cased (A-Z) runs of letters and characters beyond ASCII; a language keeps those
    in at least `least_documents` of its rows. A term that occurs n times among the N kept ones of
    a source has a share p of (n + 1) / (N + number of kept terms), in billionths plus one. Against
    another share q it diverges by (p - q)^2 / q. All divisions round down.

    Part `pair` has a row for every other source of the language, its value summed over all kept
    terms; part `term` the `top_terms` terms that the source uses more than its language does.
    Null texts, languages and sources count as ''. Equal rows count each for itself. Sources whose
    texts are empty take part with no terms.
    """
    names = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in names.items()])
    terms = kept_terms(term_counts(distinct_texts(texts)), least_documents)

    uses = terms.select("lang", "term", "total", F.inline("counts"))
    used = uses.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("lang_size"))
    groups = texts.select("lang", "source").distinct().join(vocabulary, "lang", "left").join(used, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["kept", "lang_size", "used"])
    sizes = {"size": F.col("used") + F.col("kept"), "lang_size": F.col("lang_size") + F.col("kept")}
    groups = groups.withColumns(sizes).withColumn("p0", F.when(F.col("kept") > 0, share(F.lit(0), F.col("size"))))
    groups = staged(groups, "source_vocabularies")

    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "p0", share(F.col("n"), F.col("size")).alias("p"), share(F.col("total"), F.col("lang_size")).alias("q")
    )
    typical = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = typical.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)
    return source_pairs(groups, shares).withColumn("rank", F.row_number().over(by_value)).unionByName(typical)


def source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, part, item, value): the divergence of every two sources of a language over all its terms.

    All terms count as unused by both at first. Terms that one source uses correct that by their
    share, of which there are few different ones; terms that both use are compared by `shared_terms`.
    """
    others = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("item_p0"))
    pairs = groups.join(others, "lang").filter(F.col("source") != F.col("item"))
    p, p0, item_p0 = F.col("p"), F.col("p0"), F.col("item_p0")

    alike = shares.groupBy("lang", "source", "p", "p0").agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("terms"))
    met = alike.join(others, "lang").filter(F.col("source") != F.col("item"))
    as_source = F.struct("source", "item", (F.col("terms") * (divergence(p, item_p0) - divergence(p0, item_p0))).alias("one"))
    as_item = F.struct(F.col("item").alias("source"), F.col("source").alias("item"), (F.col("terms") * (divergence(item_p0, p) - divergence(item_p0, p0))).alias("one"))
    one = met.select("lang", F.inline(F.array(as_source, as_item))).groupBy("lang", "source", "item").agg(F.sum("one").alias("one"))

    both = shared_terms(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("uses")))
    key = ["lang", "source", "item"]
    neither = F.col("kept").cast("decimal(20,0)") * divergence(p0, item_p0)
    value = sum((F.coalesce(part, F.lit(0)) for part in (neither, F.col("one"), F.col("both"))), F.lit(0)).cast("long")
    summed = pairs.join(one, key, "left").join(both, key, "left")
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of the documents' sources are from each other, and their typical terms."""
    return source_divergence(read_table(spark, root, "documents"))
