"""Running incremental jobs as Structured Streaming queries over log folders.

Every stream job reads its log tables as file streams, keeps its progress in a checkpoint
under the shared work folder, and can be started again at any time: a restart resumes after
the last committed micro-batch. State that a job owns (membership, the match table, arms,
the profile store) is rewritten per micro-batch as a new Parquet snapshot whose path carries
the batch id, so a batch replayed after a failure overwrites its own snapshot and nothing
else, and readers never see a half-written table.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelflow.session import work_dir
from pixelflow.sources.tables import table_path


#: Readers of a snapshot may still be busy when the next one is written.
KEPT_SNAPSHOTS = 3


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table, one Parquet file or a folder of part files, as a file stream with its own schema.

    New files that land in the folder later are picked up by the next run; files already
    processed are remembered by the checkpoint and never read twice.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream takes a plain path for a folder only; a pattern may name a single file too.
    return reader.parquet(re.sub("t$", "[t]", table_path(folder, name)))


def folder_stream(spark: SparkSession, folder: str, like: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All Parquet files under `folder` as a stream, with the schema of the table `like`."""
    schema = spark.read.parquet(like).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder.rstrip("/"))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Processes everything available now in as many micro-batches as the source allows,
    then stops; the checkpoint makes the next run resume where this one ended."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    return q


def job_dir(spark: SparkSession, job: str, tag: str) -> str:
    """Folder of one stream job's checkpoint and state, stable across restarts for one input."""
    return f"{work_dir(spark)}/pixelflow/streams/{job}/{tag}"


class BatchSnapshots:
    """A state table kept as one Parquet snapshot per micro-batch.

    `commit(df, batch_id)` writes `<base>/snap/batch=<id>` (replacing a partial write of the
    same batch) and then records the batch id in a small commit log; `latest(before)` reads
    the newest committed snapshot of an earlier batch. Snapshots are written, not cached, so
    the lineage of each batch starts at the previous snapshot's files.

    Of the snapshots that it wrote itself, an instance keeps the last `KEPT_SNAPSHOTS` and deletes
    older ones. Those of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._own: list[int] = []

    def _path(self, batch_id: int) -> str:
        return f"{self.base}/snap/batch={batch_id}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/_commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_id(self, before: int | None = None) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("batch_id") < F.lit(before))
        row = commits.agg(F.max("batch_id").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def latest(self, before: int | None = None) -> DataFrame | None:
        found = self.latest_id(before)
        return None if found is None else self.spark.read.parquet(self._path(found))

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(batch_id))
        self.spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("append").parquet(
            f"{self.base}/_commits"
        )
        self._own = [*(b for b in self._own if b != batch_id), batch_id]
        for old in self._own[:-KEPT_SNAPSHOTS]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self._path(old))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._own = self._own[-KEPT_SNAPSHOTS:]
        return self.spark.read.parquet(self._path(batch_id))
