import re
from collections import Counter

import pytest

from pixelflow.llm.decontamination import decontaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    """Made-up items: passages of the documents in other spelling, short, empty, null and repeated ones."""
    items = [(i, " ".join(words_of(texts[i])[3:30]).upper().replace(" ", "--")) for i in range(0, 40, 3)]
    items += [(50, "one"), (51, None), (52, " .,"), (10, "three ONE two"), (53, "two three"), (None, "it's"), (54, texts[7]), (54, texts[7])]
    return items, spark.createDataFrame(items, "item_id long, text string")


def expected(doc_words, items):
    hit, names = set(), set()
    for name, text in items:
        item = words_of(text)
        size = min(10, len(item))
        for window in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
            for i in range(len(doc_words) - size + 1):
                if tuple(doc_words[i : i + size]) == window:
                    hit |= set(range(i, i + size))
                    names.add("" if name is None else str(name))
    return hit, names


@pytest.mark.parametrize("sent_bytes", [1 << 24, 400])
def test_passages_equal_a_search_of_every_window(documents, texts, benchmark, sent_bytes):
    items, table = benchmark
    rows = {r.doc_id: r for r in find_passages(documents, table, sent_bytes=sent_bytes).collect()}
    assert rows.keys() == texts.keys()
    contaminated = 0
    for doc, text in texts.items():
        own, row = words_of(text), rows[doc]
        hit, names = expected(own, items)
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
        assert {p.first_word + i for p in row.passages for i in range(p.words)} == hit
        for p in row.passages:
            assert words_of(text.encode()[p.start : p.end].decode()) == own[p.first_word : p.first_word + p.words]
        contaminated += bool(hit)
    assert contaminated > 8


def test_cleaned_texts_lack_the_passages_and_keep_all_columns(documents, texts, benchmark, no_documents):
    items, table = benchmark
    cleaned = decontaminated(documents, table)
    assert cleaned.columns == documents.columns
    rows = {r.doc_id: r for r in cleaned.collect()}
    for doc, text in {r.doc_id: r.text for r in documents.collect()}.items():
        own = words_of(text)
        hit, _ = expected(own, items)
        assert (doc in rows) == (len(hit) <= 0.5 * len(own))
        if doc in rows:
            assert rows[doc].id == "clash" and (hit or rows[doc].text == text)
            assert words_of(rows[doc].text) == [w for i, w in enumerate(own) if i not in hit]
    assert decontaminated(no_documents, table).count() == 0
    assert Counter(r.n_hit for r in find_passages(documents, table.limit(0)).collect()) == {0: len(texts)}
