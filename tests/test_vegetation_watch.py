"""The vegetation watch against a plain version, and over late deliveries and restarts."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from landframe.plans.composites import clear_observations
from landframe.plans.images import ndvi
from landframe.sources.tables import Tables
from landframe.streaming import vegetation_watch as V
from tests.test_streaming import delivered_folder, deliveries, publish


def plain(rows, baseline):
    """State per pixel of (px, py, acquired, NDVI) rows."""
    seen, out = defaultdict(lambda: defaultdict(list)), {}
    for x, y, at, value in rows:
        if value is not None and baseline.get((x, y)) is not None:
            seen[x, y][at].append(value)
    for pixel, looks in seen.items():
        looks = [(at, sum(v) / len(v)) for at, v in sorted(looks.items())]
        low = [baseline[pixel] - v >= 0.3 - 1e-9 for _, v in looks]
        alert = next((looks[k][0] for k in range(1, len(looks)) if low[k - 1] and low[k]), None)
        out[pixel] = (pytest.approx(baseline[pixel]), len(looks), pytest.approx(looks[-1][1]), alert)
    return out


def states(df):
    return {(r.px, r.py): (r.baseline_ndvi, r.looks, r.last_ndvi, r.alert_at) for r in df.collect()}


def test_alerts_match_plain_version(spark):
    rng = random.Random(9)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=5 * k) for k in range(8)]
    rows = [(x, 0, rng.choice(days), rng.choice([None, 0.2, 0.5, 0.6, 0.8])) for x in range(60) for _ in range(rng.randint(1, 12))]
    baseline = {(x, 0): rng.choice([None, 0.5, 0.8, 0.9]) for x in range(55)}
    tiled = spark.createDataFrame([("2024", "t", *r) for r in rows],
                                  "period string, tile string, px long, py long, acquired timestamp, NDVI double")
    base = spark.createDataFrame([("t", *k, v) for k, v in baseline.items()], "tile string, px long, py long, baseline_ndvi double")
    want = plain(rows, baseline)
    assert states(V.watch(tiled, base)) == want and {bool(s[3]) for s in want.values()} == {True, False}


def test_late_deliveries_and_restart(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    # A baseline above the real one, so that alerts occur.
    index = ndvi(spark, sf0001).withColumn("NDVI", F.col("NDVI") + 0.3)
    baseline, inbox = V.stored_baseline(spark, index), f"{scratch}/inbox"
    for names in (((1, "b"),), ((2, "c"), (0, "a"))):
        parts = deliveries(spark, sf0001, f"{scratch}/{names[0][1]}")
        for k, name in names:
            publish(parts[k], inbox, name)
        V.start_watch(spark, tables, baseline, inbox, f"{scratch}/watch", glob="obs_*.parquet", files_per_batch=1).awaitTermination()
    scenes = tables.scenes.select("scene_id", "acquired").distinct()
    clear = clear_observations(spark, sf0001).where("period = '2024'").join(scenes, "scene_id").collect()
    rows = [(r.px, r.py, r.acquired, (r.B8 - r.B4) / (r.B8 + r.B4) if r.B8 is not None and r.B4 is not None and r.B8 + r.B4 else None)
            for r in clear]
    want = plain(rows, {(r.px, r.py): r.NDVI for r in index.collect()})
    assert states(V.read_watch(spark, f"{scratch}/watch")) == want and any(s[3] for s in want.values())


def test_watch_reads_folders_of_part_files(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    baseline = V.stored_baseline(spark, ndvi(spark, sf0001))
    V.start_watch(spark, tables, baseline, sf0001, f"{scratch}/file").awaitTermination()
    V.start_watch(spark, tables, baseline, delivered_folder(tables, scratch), f"{scratch}/folder").awaitTermination()
    want = states(V.read_watch(spark, f"{scratch}/file"))
    assert want and states(V.read_watch(spark, f"{scratch}/folder")) == want
