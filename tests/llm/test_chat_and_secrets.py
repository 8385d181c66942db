import hashlib
import re
import time

from pyspark.sql import functions as F

from pixelflow.llm.chat import conversation_round_trip
from pixelflow.llm.secrets import find_secrets, mask_secrets, trigram_query


def test_conversations_come_back_with_their_control_strings(spark):
    # made-up turns, some of them nothing but control strings
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", r"<\/s> <|end|> [\INST] <\\/s>"),
        (1, 2, "assistant", None),
        (2, 0, None, "é 😀"),
        (2, 0, None, "é 😀"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in conversation_round_trip(table).collect()}
    for conversation in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conversation]
        trained = "".join(text for role, text in own if role == "assistant")
        row = rows[conversation]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(own), len(trained))
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert conversation_round_trip(table.limit(0)).count() == 0


def test_secrets_are_where_the_patterns_match(spark):
    # made-up credentials
    texts = [
        'é API_KEY = "abcdef123" token:abc token=token:abcdefg',
        "AKIA" + "Z" * 16 + " AKIA123 " + "0af" * 9,
        "secret=" + "ab12" * 8,
        "",
        None,
        "nothing here",
    ]
    without_id = [(None, "password=qwerty77 AKIA" + "Y" * 16), (None, "nothing here")]
    docs = spark.createDataFrame([*enumerate(texts), *without_id], "doc_id long, text string")
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = ((assign, 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24))
    found = find_secrets(docs).withColumn("masked", mask_secrets(F.col("text"), F.col("secrets")))
    rows = found.collect()
    assert len(rows) == len(texts) + len(without_id)
    for row in rows:
        matches = [(m.start(), k, m.end()) for k, (p, g, n) in enumerate(rules) for m in re.finditer(p, row.text or "") if len(m[g]) >= n]
        assert [tuple(s) for s in row.secrets] == sorted(matches)
        assert row.masked is None or "AKIAZ" not in row.masked and "abcdef123" not in row.masked
    assert find_secrets(docs.limit(0)).count() == 0


def test_a_text_full_of_hashes_takes_seconds(spark):
    # made-up checksums, among them one that starts in one masked block and ends in the next
    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    docs = spark.createDataFrame([(1, "é\n".join(hashes)), (1, "nothing"), (1, "token=abcdefg")], "doc_id long, text string")
    begun = time.monotonic()
    rows = find_secrets(docs).select(mask_secrets(F.col("text"), F.col("secrets")).alias("masked"), "secrets").collect()
    assert time.monotonic() - begun < 60
    by_size = sorted(rows, key=lambda row: len(row.secrets))
    assert [row.masked for row in by_size] == ["nothing", "[secret]", "é\n".join(["[secret]"] * len(hashes))]
    assert [s.start for s in by_size[2].secrets] == list(range(0, 34 * len(hashes), 34))


def test_private_keys_are_masked_with_their_bodies(spark):
    # made-up keys: random-looking base64 that belongs to nothing
    lines = ["MIIEowIBAAKCAQEA" + "q7Zr+/9x" * 6, "x0Yb" * 16, "Tm90QUtleQ=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    long = "\n".join(["x0Yb" * 16] * 3000)
    cases = [
        ("a ", "\n".join([begin, *lines, end]), "\nb"),
        ("a ", "\r\n".join([begin, *lines]), "\r\n\r\nSome words follow."),
        ("é ", " ".join([begin, *lines, end]), " b"),
        ("", " ".join([begin, *lines]), " some words"),
        ('key = "', "\\n".join([begin, *lines, end]), '\\n"'),
        ("", f"{begin}\n{headers}" + "\n".join([*lines, end]), ""),
        ("", f"{begin}\n{headers}" + "\n".join(lines), "\nSome words follow."),
        ("", f"{begin}\n    {lines[0]}\n    c2hvcnQ", "\nuser=me"),
        ("A key opens with ", begin, " and goes on in base64.\n-----\nOther text"),
        ("", f"{begin}\n{long}\n{end}", "\nb"),
        ("", f"{begin}\n{long}", "\n\nb"),
    ]
    docs = spark.createDataFrame([(i, "".join(case)) for i, case in enumerate(cases)], "doc_id long, text string")
    masked = find_secrets(docs).select("doc_id", mask_secrets(F.col("text"), F.col("secrets")).alias("text"))
    assert {r.doc_id: r.text for r in masked.collect()} == {i: f"{a}[secret]{b}" for i, (a, _, b) in enumerate(cases)}
    twice = docs.limit(0).union(spark.createDataFrame([(1, f"{begin}\n{lines[0]}\n\nSome words.\n{cases[0][1]}")], docs.schema))
    assert find_secrets(twice).select(mask_secrets(F.col("text"), F.col("secrets"))).first()[0] == "[secret]\n\nSome words.\n[secret]"


def test_trigram_queries_hold_what_every_match_needs():
    assert trigram_query("ab(cd|ef)g?h") == [frozenset(s) for s in (("abc", "bcd", "cdg", "dgh"), ("abc", "bcd", "cdh"), ("abe", "bef", "efg", "fgh"), ("abe", "bef", "efh"))]
    assert trigram_query("[0-9]{24,}x") == [frozenset()]
