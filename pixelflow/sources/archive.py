"""Log archives of gzip text files, some of which may be broken: each file is loaded whole or not at all."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a file that are unpacked at once, and lines that are passed on together.
UNPACKED_BYTES = 1 << 20
GZIP = 31  # zlib's window setting for a gzip stream


def unpacked(data: memoryview) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members. Raises an error if it is cut short or corrupt."""
    rest = data
    while True:
        member = zlib.decompressobj(GZIP)
        while not member.eof:
            part = member.decompress(rest, UNPACKED_BYTES)
            rest = member.unconsumed_tail
            if not part and not rest and not member.eof:
                raise EOFError("the file ends before its data does")
            yield part
        rest = member.unused_data
        if not rest:
            return


def file_problem(data: memoryview) -> str | None:
    """Why a file can't be read to its end; None if it can."""
    try:
        for _ in unpacked(data):
            pass
    except (zlib.error, EOFError) as problem:
        return f"{type(problem).__name__}: {problem}"
    return None


def lines_of(data: memoryview) -> Iterator[list[bytes]]:
    """The lines of a sound file, some at a time. Only a line feed ends a line."""
    left = b""
    for part in unpacked(data):
        *whole, left = (left + part).split(b"\n")
        yield whole
    if left:
        yield [left]


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """(path, line_no, line, reason) of all gzip files under `root`; paths are relative to it.

    Each file has one row without a line, which tells with a `reason` if the file is damaged. Sound
    files also have a row per line, numbered from 0. A file is unpacked twice, first to see that
    it can be read to its end, so none of its lines gets out if it can't; unpacked text is never
    held whole. Spark leaves out files of 0 bytes. It reads a few small files per partition; these
    are put together to as many tasks as a shuffle has, so that small files don't make small tasks.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            path, line_no, line, reason = zip(*rows)
            columns = [pa.array(path), pa.array(line_no, pa.int64()), pa.array(line, pa.binary()).cast(pa.string()), pa.array(reason, pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["path", "line_no", "line", "reason"])

        for batch in batches:
            rows, size = [], 0
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer())
                reason = file_problem(data)
                rows.append((path, None, None, reason))
                first = 0
                for lines in lines_of(data) if reason is None else ():
                    rows += [(path, first + i, line, None) for i, line in enumerate(lines)]
                    first += len(lines)
                    size += sum(map(len, lines)) + len(lines)
                    if size >= UNPACKED_BYTES:
                        yield table(rows)
                        rows, size = [], 0
            if rows:
                yield table(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(root)
    folder = root.rstrip("/").split("://")[-1].removeprefix("file:")
    relative = F.substring_index("path", f"{folder}/", -1)
    files = files.select(relative.alias("path"), "content").coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.mapInArrow(load, "path string, line_no long, line string, reason string")


def archive_files(loaded: DataFrame) -> DataFrame:
    """(path, status, lines, bytes) of every file: `loaded` or `damaged`, and what was loaded of it."""
    return loaded.groupBy("path").agg(
        F.when(F.count("reason") > 0, F.lit("damaged")).otherwise(F.lit("loaded")).alias("status"),
        F.count("line").alias("lines"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("long").alias("bytes"),
    )
