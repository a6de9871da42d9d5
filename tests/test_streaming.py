"""Streaming jobs survive stops and restarts and end equal to their batch counterparts."""

import os
import shutil

from pyspark.sql import functions as F

from landframe.plans.composites import clear_observations_df
from landframe.operators.composite import median_composite
from landframe.sources.tables import Tables
from landframe.streaming.clear_stream import ClearBatches, append_batch, start_clear_stream
from landframe.streaming.composite_refresh import read_composite, start_refresh


def deliveries(spark, sf_dir, folder):
    """Split observations into three delivery folders; the third repeats rows of the first."""
    obs = Tables(spark, sf_dir).observations
    part = F.pmod(F.xxhash64("scene_id", "px", "py"), F.lit(3))
    for k in range(3):
        chunk = obs.where(part == k)
        if k == 2:
            chunk = chunk.unionByName(obs.where(part == 0).limit(200))
        chunk.coalesce(1).write.parquet(f"{folder}/staging/d{k}")
    return [f"{folder}/staging/d{k}" for k in range(3)]


def publish(src, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    f = [p for p in os.listdir(src) if p.endswith(".parquet")][0]
    shutil.copy(os.path.join(src, f), os.path.join(dst_dir, f"obs_{name}.parquet"))


def test_clear_stream_restart(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    parts = deliveries(spark, sf0001, scratch)
    inbox = f"{scratch}/inbox"
    publish(parts[0], inbox, "a")
    publish(parts[1], inbox, "b")
    q = start_clear_stream(spark, tables, inbox, f"{scratch}/out", f"{scratch}/ckpt", glob="obs_*.parquet",
                           files_per_batch=1)
    q.awaitTermination()
    publish(parts[2], inbox, "c")
    q = start_clear_stream(spark, tables, inbox, f"{scratch}/out", f"{scratch}/ckpt", glob="obs_*.parquet",
                           files_per_batch=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").select(*clear_observations_df(tables).columns)
    want = clear_observations_df(tables)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_composite_refresh_restart(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    parts = deliveries(spark, sf0001, scratch)
    inbox = f"{scratch}/inbox"
    publish(parts[0], inbox, "a")
    start_refresh(spark, tables, inbox, f"{scratch}/rt", glob="obs_*.parquet", files_per_batch=1).awaitTermination()
    first = read_composite(spark, f"{scratch}/rt").count()
    publish(parts[1], inbox, "b")
    publish(parts[2], inbox, "c")
    start_refresh(spark, tables, inbox, f"{scratch}/rt", glob="obs_*.parquet", files_per_batch=1).awaitTermination()
    got = read_composite(spark, f"{scratch}/rt")
    want = median_composite(clear_observations_df(tables))
    assert first > 0
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batch_reads_quality_of_its_own_dates(spark, sf0001):
    tables = Tables(spark, sf0001)
    clear = ClearBatches(tables)
    all_dates = clear.dates(tables.observations)
    scene = tables.observations.join(clear.scene_dates, "scene_id").first().scene_id
    batch = tables.observations.where(F.col("scene_id") == scene)
    dates = clear.dates(batch)
    assert len(dates) == 1 < len(all_dates)
    plan = clear.clear_rows(batch, dates)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert any("PartitionFilters" in line and "acq_date" in line and str(dates[0]) in line
               for line in plan.splitlines())


def test_repeated_and_restarted_batches_add_nothing(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    clear = ClearBatches(tables)
    out = f"{scratch}/table"
    want = clear_observations_df(tables).count()
    append_batch(clear, tables.observations, 0, out)
    append_batch(clear, tables.observations, 0, out)    # the same batch after a stop
    append_batch(clear, tables.observations, 1, out)    # a later delivery of the same rows
    append_batch(clear, tables.observations.limit(0), 2, out)
    assert want > 0 and spark.read.parquet(out).count() == want


def test_single_batch_needs_no_stored_quality(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    once = ClearBatches(tables, several=False)
    assert all("clear_quality" not in f for f in once.quality.inputFiles())
    start_clear_stream(spark, tables, sf0001, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    want = clear_observations_df(tables)
    got = spark.read.parquet(f"{scratch}/out").select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def delivered_folder(tables, scratch):
    """A data folder whose observations are a folder of part files, as Spark writes them."""
    tables.observations.repartition(3).write.parquet(f"{scratch}/data/observations.parquet")
    return f"{scratch}/data"


def test_clear_stream_reads_folders_of_part_files(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    source = delivered_folder(tables, scratch)
    start_clear_stream(spark, tables, source, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    want = clear_observations_df(tables)
    got = spark.read.parquet(f"{scratch}/out").select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_composite_refresh_reads_folders_of_part_files(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    start_refresh(spark, tables, delivered_folder(tables, scratch), f"{scratch}/rt").awaitTermination()
    got, want = read_composite(spark, f"{scratch}/rt"), median_composite(clear_observations_df(tables))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
