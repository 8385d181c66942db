"""Streams over tables of several files, resumed by another session."""

import json
import os
import subprocess
import sys

JOB = """
import json, sys
from pyspark.sql import SparkSession
from pixelflow.plans import streams
root, work = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", work).getOrCreate())
rows = streams.stream_match_table(spark, root).count()
batches = len(spark.sparkContext._jvm.java.io.File(work).list())
print("RESULT", json.dumps([rows, batches]))
"""


def run_in_new_session(root, work):
    done = subprocess.run([sys.executable, "-c", JOB, root, work], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert "RESULT" in done.stdout, done.stderr[-2000:]
    return json.loads(done.stdout.split("RESULT")[1])


def test_second_session_adds_only_the_new_part_files(spark, data_root, tmp_path):
    responses = spark.read.parquet(os.path.join(data_root, "sf0.001", "sync_response.parquet"))
    first, second = responses.randomSplit([0.5, 0.5], seed=3)
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    os.makedirs(work)
    first.repartition(3).write.parquet(f"{root}/sync_response.parquet")
    early, _ = run_in_new_session(root, work)
    second.repartition(2).write.mode("append").parquet(f"{root}/sync_response.parquet")
    late, _ = run_in_new_session(root, work)

    from pixelflow.plans.sync import match_table

    assert 0 < early < late == match_table(spark, root).count()
