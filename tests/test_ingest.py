"""The hit-log ingest: both lake copies hold each good line once, also after a rerun."""

import os

from pixelflow.plans import ingest as ing
from pixelflow.sources import lake


def test_rerun_writes_no_line_twice(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "lake")
    first = ing.hit_log_ingest(spark, root, out)
    n = first.count()
    again = ing.hit_log_ingest(spark, root, out)
    cols = list(ing.LAKE_COLUMNS)
    date_first = sorted(map(tuple, again.select(*cols).collect()), key=repr)
    tenant_first = sorted(map(tuple, lake.read_lake(spark, out, "tenant_first").select(*cols).collect()), key=repr)
    assert len(date_first) == n == len({(r[0], r[1]) for r in date_first})
    assert date_first == tenant_first


def test_loading_a_day_again_changes_nothing(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    hits = spark.read.parquet(os.path.join(data_root, "sf0.001", "site_hit.parquet"))
    rows = lake.lake_rows(lake.typed_hits(hits))
    out = str(tmp_path / "lake")
    lake.write_lake(rows, out)
    cols = rows.columns
    before = {
        order: sorted(map(tuple, lake.read_lake(spark, out, order).select(*cols).collect()), key=repr)
        for order in ("date_first", "tenant_first")
    }
    day = rows.select(F.min("day")).first()[0]
    lake.write_lake(rows.filter(F.col("day") == F.lit(day)), out)
    for order, want in before.items():
        got = sorted(map(tuple, lake.read_lake(spark, out, order).select(*cols).collect()), key=repr)
        assert got == want, order


def test_files_of_one_partition_load_one_by_one(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    lines = lake.type_hit_lines(spark.read.parquet(os.path.join(data_root, "sf0.001", "site_hit.parquet")))
    keys = ["day", "hour", "tenant"]
    shared = lines.groupBy(*keys).agg(F.array_sort(F.collect_set("src_file")).alias("files")).filter(F.size("files") > 1)
    files = shared.orderBy(*keys).first()["files"]
    out = str(tmp_path / "lake")
    for file in files:
        lake.write_lake(lines.filter(F.col("src_file") == file), out)
    want = lines.filter(F.col("src_file").isin(files)).select("src_file", "line_no").distinct().count()
    for order in lake.COPIES:
        assert lake.read_lake(spark, out, order).count() == want
