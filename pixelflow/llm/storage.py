"""Written tables between the steps of a job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pixelflow.session import new_path


#: Tables that this process has written and not discarded.
_written: set[str] = set()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared work folder and read it back.

    The written table ends the lineage: executors lost later repeat no earlier step.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the table that `staged` returned as `df`, once nothing reads it any more."""
    spark = df.sparkSession
    for path in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        made = next((own for own in _written if own.split("/pixelflow/")[-1] == path.split("/pixelflow/")[-1]), None)
        if made:
            target = spark._jvm.org.apache.hadoop.fs.Path(made)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
            _written.remove(made)
