import random
import re
from collections import Counter, defaultdict

from pixelflow.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def divergence_by_loops(rows, top_terms):
    """Every language, source and term visited in turn."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups.add((lang, source))
    want = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for other, s in groups if other == lang]
        of_lang = sum((counts[lang, s] for s in sources), Counter())

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (found[t] + 1) // total for t in kept}

        for source in sources:
            p, q = shares(counts[lang, source]), shares(of_lang)
            terms = sorted((-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t])
            want |= {(lang, source, "term", t.decode(), -f, rank + 1) for rank, (f, t) in enumerate(terms[:top_terms])}
            others = {s: shares(counts[lang, s]) for s in sources if s != source}
            values = sorted((-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), s.encode()) for s, r in others.items())
            want |= {(lang, source, "pair", s.decode(), -f, rank + 1) for rank, (f, s) in enumerate(values)}
    return want


def test_divergence_equals_loops_over_all_terms(spark):
    # made-up texts: many copies over several sources, sources without terms, and null columns
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdEé", k=draw.randint(1, 3))) for _ in range(90)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)] + ["", None, "12 34", "a,b;c 5d"]
    rows = [(draw.choice(texts), draw.choice(["x", "y"]), f"s{int(draw.random() ** 2 * 7)}") for _ in range(400)]
    rows += [("a b a", None, None), ("a b a", None, "s"), ("a B", "", ""), (None, "z", "s1"), ("1", "z", "s2"), ("", "x", "none")]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence(docs.repartition(5), top_terms=9)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == divergence_by_loops(rows, 9)
    assert source_divergence(docs.limit(0)).count() == 0
