import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: copies, near copies, shared passages, odd white space, null and empty ones."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(60)]
    long = " ".join(draw.choices(vocabulary, k=6000))
    passage = " ".join(draw.choices(vocabulary, k=12))
    near = [t.replace(" ", "  ", 3) + " end" * (i % 3) for i, t in enumerate(texts[:20])]
    texts += near + texts[5:9] + [t.upper() for t in texts[10:13]] + [f"{t} {passage}" for t in texts[20:40]]
    texts += [long, long + " x", None, None, "", " \t\n", "one", "one two three", "<|endoftext|> it's", " x   y", "𝒳 😀😀\r\n"]
    rows = [(i, text, "clash", i, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, size long, word string").repartition(5)


@pytest.fixture(scope="session")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
