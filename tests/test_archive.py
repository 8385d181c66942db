"""Archives with broken files, made up for the test."""

import gzip

from pixelflow.plans.ingest import load_archive
from pixelflow.sources.archive import read_archive


def test_broken_files_are_set_aside_whole_and_others_keep_every_line(spark, tmp_path):
    whole = gzip.compress(b"".join(b"line %d\n" % i for i in range(300_000)))
    flipped = bytearray(whole)
    flipped[len(whole) // 2] ^= 0xFF
    files = {
        "a/whole.gz": whole,
        "a/cut.gz": whole[: len(whole) // 2],
        "a/no_end.gz": whole[:-3],
        "b/flipped.gz": bytes(flipped),
        "b/text.gz": b"not packed at all",
        "b/nothing.gz": b"",
        "b/empty.gz": gzip.compress(b""),
        "c/odd.gz": gzip.compress(b"a\r\\n\n\n") + gzip.compress("é\\tb".encode()),
    }
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    found = {r.path: (r.status, r.lines, r.bytes) for r in load_archive(spark, str(tmp_path)).collect()}
    total = sum(len(f"line {i}") for i in range(300_000))
    damaged = dict.fromkeys(["a/cut.gz", "a/no_end.gz", "b/flipped.gz", "b/text.gz"], ("damaged", 0, 0))
    assert found == damaged | {"a/whole.gz": ("loaded", 300_000, total), "b/empty.gz": ("loaded", 0, 0), "c/odd.gz": ("loaded", 3, 7)}


def test_many_small_files_are_loaded_by_few_tasks(spark, tmp_path):
    for i in range(900):
        (tmp_path / f"{i}.gz").write_bytes(gzip.compress(b"line of file %d" % i))
    lines = read_archive(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.path, r.line) for r in lines.filter("line_no = 0").collect()} == {(f"{i}.gz", f"line of file {i}") for i in range(900)}
