import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from pixelflow.llm.language_model import score_texts
from pixelflow.llm.toxicity import score_toxicity
from pixelflow.llm.vector_search import exact_top_k, quantised


def test_base_scores_are_exact_and_the_model_beats_them(documents, texts, no_documents):
    rows = {r.doc_id: r for r in score_texts(documents, F.col("doc_id") % 3 != 0).collect()}
    tokens = {d: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) + [None] for d, t in texts.items()}
    seen = Counter(w for d, words in tokens.items() if d % 3 for w in words)
    total = sum(seen.values())
    for doc, words in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        row = rows[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    held = [r for d, r in rows.items() if d % 3 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(no_documents, F.lit(True)).count() == 0


def test_phrases_of_rare_words_are_learnt(spark):
    # made-up words: each "a" word is followed by its own "b" word, and no word is frequent
    rows = [(i, " ".join(f"a{(i * 7 + k) % 300} b{(i * 7 + k) % 300}" for k in range(0, 60, 3))) for i in range(300)]
    rows += [(900, "a5 b5 a8 b8"), (901, "a5 b8 a8 b5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 900).collect()}
    assert math.isclose(scores[900].base_score, scores[901].base_score)
    assert scores[900].score > scores[901].score + 3


def test_a_token_takes_few_bytes_on_its_way(spark):
    # made-up words, as unevenly frequent as those of real texts
    draw = np.random.default_rng(1).zipf(1.2, (2000, 200)) % 100_000
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in row)) for i, row in enumerate(draw)], "doc_id long, text string").coalesce(2)

    def shuffled() -> dict[Path, int]:
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {file: file.stat().st_size for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}

    earlier = shuffled()
    assert score_texts(docs, F.lit(True)).agg(F.sum("n_tokens")).first()[0] == 2000 * 201
    assert 0 < sum(size for file, size in shuffled().items() if file not in earlier) < 11 * draw.size


def test_insults_are_found_in_new_forms(spark):
    # made-up words; the stem "grobz" stands for an insult
    rows = [(i, f"ab{i % 7} cd{i % 5} ef{i % 3}" + f" grobz{i % 40}" * (i % 4 == 0)) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("text").contains("grobz"), 1).otherwise(0).alias("toxic"))
    fresh = spark.createDataFrame([(900, "ab1 grobzen cd2"), (901, "ab1 neues cd2")], docs.schema)
    scores = {r.doc_id: r.score for r in score_toxicity(docs.unionByName(fresh), labels, F.lit(True)).collect()}
    assert len(scores) == 403 and scores[900] > 0.5 > scores[901] and scores[400] < 0.3
    assert {r.score for r in score_toxicity(fresh, labels, F.lit(True)).collect()} == {0.0}


def test_nearest_vectors_equal_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=8).round(2).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[3][1]) for i in range(9)] + [(800, None), (801, [float("nan")] * 8), (802, [None] * 8)]
    table = spark.createDataFrame(vectors, "id long, raw array<double>").select("id", quantised(F.col("raw")).alias("vector"))
    usable = {i: np.floor(np.array(v) * 256) for i, v in vectors if i < 800}
    want = set()
    for query in range(0, 700, 50):
        best = sorted((-int(v @ usable[query]), i) for i, v in usable.items() if i != query)[:5]
        want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    found = exact_top_k(table, table.filter("id % 50 = 0 AND id < 700"))
    assert {tuple(r) for r in found.collect()} == want
