"""Secrets in documents, found through a trigram index."""

from __future__ import annotations

import re._constants as kinds
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelflow.llm.storage import staged
from pixelflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the match or one of its groups must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


KEY_LINE = r"-----%s [A-Z ]{0,40}PRIVATE KEY-----"
KEY_CHARS = "[A-Za-z0-9+/]"
#: A short run of base64 that ends its line or is padded, as the last one of a key.
KEY_TAIL = KEY_CHARS + r"++(?:={1,2}+(?!\S)|(?![^\r\n]))"
#: A key up to its last line, whatever stands before that; without one, its headers and base64.
PRIVATE_KEY = (
    KEY_LINE % "BEGIN"
    + r"(?:[^-]*+(?:-(?!----)[^-]*+)*+"
    + KEY_LINE % "END"
    + r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
    + rf"""(?:[\s\\"',>]*+{KEY_CHARS}{{24,}}+=*+(?:\x20{KEY_TAIL})?+|\r?\n[\x20\t]*+{KEY_TAIL})*+)"""
)

RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
)
BASE_KINDS = ("assign", "access", "hex")


#: Characters of a text that are masked at once.
MASKED_CHARS = 1 << 13

#: Stands for text that a pattern leaves open.
GAP = "\0"


def literal_ways(nodes: list) -> list[str]:
    """Every way to match a parsed pattern, as its lower-case literals with gaps between them."""
    ways = [""]
    for kind, value in nodes:
        if kind is kinds.LITERAL:
            options = [chr(value).lower()]
        elif kind is kinds.SUBPATTERN:
            options = literal_ways(value[3])
        elif kind is kinds.BRANCH:
            options = [way for branch in value[1] for way in literal_ways(branch)]
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            options = ["", *literal_ways(value[2])]
        else:
            options = [GAP]
        ways = [way + option for way in ways for option in options]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Which lower-case trigrams a text that matches must hold: all of at least one set.

    A pattern that can match without any sure trigram has the query of one empty set.
    """
    sets = {
        frozenset(run[i : i + 3] for run in way.split(GAP) for i in range(len(run) - 2))
        for way in literal_ways(list(regex_parser.parse(pattern)))
    }
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, id) of lower-cased texts, for the trigrams that queries name."""
    lowered = docs.select("id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("id", F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, candidate_kinds): the rules whose trigram query the document's postings satisfy."""
    clauses = [(rule.kind, n, sorted(c)) for rule in rules for n, c in enumerate(trigram_query(rule.pattern))]
    postings = trigram_postings(docs, sorted({t for _, _, c in clauses for t in c}))
    uses: dict[str, list[Column]] = {}
    for kind, n, clause in clauses:
        for trigram in clause:
            use = F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("clause"), F.lit(len(clause)).alias("needed"))
            uses.setdefault(trigram, []).append(use)
    asked = F.create_map(*[c for t, found in uses.items() for c in (F.lit(t), F.array(*found))])
    met = postings.select("id", F.explode(asked[F.col("trigram")]).alias("use")).groupBy("id", "use").count()
    met = met.filter(F.col("count") >= F.col("use.needed"))
    return met.groupBy("id").agg(F.collect_set("use.kind").alias("candidate_kinds"))


def match_lengths(text: Column, rule: Rule) -> Column:
    """(gap, length, measured) of every match of a rule: the characters before it since the last one,
    its own, and those that the rule measures. NULL if the text has no match."""

    def lengths(strings: Column) -> Column:
        return F.transform(strings, F.char_length)

    pattern = F.lit(rule.pattern)
    whole, measured = (lengths(F.regexp_extract_all(text, pattern, F.lit(group))) for group in (0, rule.group))
    zipped = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), whole.alias("length"), measured.alias("measured"))
    return F.when(F.regexp_like(text, pattern), zipped)


def match_spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, secrets) of the texts (id, text, candidate_kinds) with matches. Every match is a row, and its
    place a running sum, so the work grows with the number of matches."""
    found = []
    for number, rule in enumerate(rules):
        lengths = match_lengths(F.col("text"), rule)
        if trigram_query(rule.pattern) != [frozenset()]:
            lengths = F.when(F.array_contains("candidate_kinds", rule.kind), lengths)
        found.append(F.struct(F.lit(number).alias("kind"), F.lit(rule.least).alias("least"), lengths.alias("matches")))
    by_kind = texts.select("id", F.inline(F.array(*found))).filter(F.col("matches").isNotNull())
    matches = by_kind.select("id", "kind", "least", F.posexplode("matches").alias("number", "match"))
    so_far = Window.partitionBy("id", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("match.gap") + F.coalesce("match.length", F.lit(0))).over(so_far).cast("int")
    placed = matches.withColumn("end", end).filter(F.col("match.measured") >= F.col("least"))
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "kind", "end")
    return placed.groupBy("id").agg(F.array_sort(F.collect_list(span)).alias("secrets"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """`docs` with a column `secrets`: (start, kind, end) of every match, by start, then kind.

    `kind` numbers the rules. Rules whose trigram query names trigrams are tried only on the
    documents that the index returns for them; the others scan every text. Positions count
    characters from 0, ends are exclusive. Null and empty texts hold nothing.

    Rows are numbered and written first, so ids may repeat or be null, and texts stay where they
    are while the short lists of candidates and matches are joined to them.
    """
    row = F.struct(*docs.columns).alias("row")
    numbered = staged(docs.select(F.monotonically_increasing_id().alias("id"), row), "numbered_documents")
    texts = numbered.select("id", F.coalesce(F.col("row")[text_column], F.lit("")).alias("text"))
    found = staged(candidates(texts, tuple(r for r in rules if trigram_query(r.pattern) != [frozenset()])), "secret_candidates")
    secrets = staged(match_spans(texts.join(found, "id", "left"), rules), "secret_spans")
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return numbered.join(secrets, "id", "left").select("row.*", F.coalesce("secrets", none).alias("secrets"))


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by `mask`; spans that overlap share one mask.

    The text is masked in blocks, so that a text with many secrets isn't copied for each of them.
    """

    def mask_block(block: Column, number: Column) -> Column:
        first = number * MASKED_CHARS

        def cover(done: Column, span: Column) -> Column:
            start, end = span["start"] - first, span["end"] - first
            between = F.substring(block, done["end"] + 1, F.greatest(start - done["end"], F.lit(0)))
            return F.struct(
                F.concat(done["text"], between, F.when(start < done["end"], "").otherwise(mask)).alias("text"),
                F.greatest(done["end"], end).alias("end"),
            )

        inside = F.filter(secrets, lambda span: (span["end"] > first) & (span["start"] < first + MASKED_CHARS))
        rest = lambda done: F.concat(done["text"], F.substring(block, done["end"] + 1, F.lit(MASKED_CHARS)))
        return F.aggregate(inside, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), cover, rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{MASKED_CHARS}}}"), F.lit(0))
    return F.when(F.size(secrets) > 0, F.array_join(F.transform(blocks, mask_block), "")).otherwise(text)


def spell_spans(secrets: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(number: int) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the basic kinds, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    basic = F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))
    counts = [count_kind(n).alias(f"n_{kind}") for n, kind in enumerate(BASE_KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(spell_spans(basic), 256).alias("base_sha256"), spell_spans(F.col("secrets")).alias("spans")
    )
