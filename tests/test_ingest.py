"""Observation ingestion: validation reasons, deduplication, nodata and the date partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators import quality
from landframe.plans import scenes as scenes_plans
from landframe.sources.ingest import clean_observations, ingest, read_ingested, validate_observations
from landframe.sources.tables import Tables


def made_up(spark):
    """Made-up observations around scene 1 of a 100 x 100 grid with nodata 0."""
    t = dt.datetime(2019, 5, 1, 12, tzinfo=dt.timezone.utc)
    band = lambda v: [v] * 12
    rows = [
        (1, 0, 0, *band(100), t), (1, 0, 0, *band(100), t),          # repeated delivery
        (1, 5, 6, *([0] + [200] * 11), t),                            # nodata in B1
        (1, 7, 7, *([None] + [300] * 11), t),                         # null band is allowed
        (1, 100, 3, *band(100), t),                                   # px outside the grid
        (1, 3, -1, *band(100), t),                                    # py outside the grid
        (1, 4, 4, *([70000] + [100] * 11), t),                        # band above 65535
        (9, 1, 1, *band(100), t),                                     # unknown scene
        (1, None, 8, *band(100), t),                                  # missing px
    ]
    obs = spark.createDataFrame(rows, S.OBSERVATIONS)
    scenes = spark.createDataFrame(
        [(1, "p", "g", dt.datetime(2019, 4, 30, 23, 30, tzinfo=dt.timezone.utc), 0.5, 19, "N0213",
          0.0, 0.0, 1.0, 1.0, t)], S.SCENES)
    grids = spark.createDataFrame([("g", 32644, 0.0, 0.0, 10.0, -10.0, 100, 100, 0.0)], S.GRIDS)
    return obs, scenes, grids


def test_validation_and_cleaning(spark):
    obs, scenes, grids = made_up(spark)
    v = validate_observations(obs, scenes, grids)
    reasons = sorted((r["px"] or 0, r["py"], r["reason"]) for r in v.where(F.col("reason").isNotNull()).collect())
    assert reasons == [(0, 8, "pixel outside grid"), (1, 1, "unknown scene"), (3, -1, "pixel outside grid"), (4, 4, "band value outside 0..65535"),
                       (100, 3, "pixel outside grid")]
    clean = {(r["px"], r["py"]): r for r in clean_observations(v).collect()}
    assert set(clean) == {(0, 0), (5, 6), (7, 7)}
    assert clean[(5, 6)]["B1"] is None and clean[(5, 6)]["B2"] == 200
    assert clean[(7, 7)]["B1"] is None and clean[(0, 0)]["B12"] == 100
    assert clean[(0, 0)]["acq_date"] == dt.date(2019, 4, 30)


def test_written_tables(spark, sf0001, scratch):
    out = ingest(spark, Tables(spark, sf0001), scratch)
    n = Tables(spark, sf0001).observations.select("scene_id", "px", "py").distinct().count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert out.count() == n and quarantined == 0
    assert out.groupBy("scene_id", "px", "py").count().where("count > 1").count() == 0
    dates = [p for p in __import__("os").listdir(f"{scratch}/observations") if p.startswith("acq_date=")]
    assert len(dates) == out.select("acq_date").distinct().count()
    columns = S.OBSERVATIONS.fieldNames()
    for _ in range(2):
        assert read_ingested(spark, f"{scratch}/observations").columns == [*columns, "acq_date"]
    assert S.OBSERVATIONS.fieldNames() == columns


def pairs_of_rows(spark, obs):
    """Made-up observations: 1,000 pixels, each of them twice, in a single partition."""
    pixels = spark.range(2000).selectExpr("id % 50 AS px", "id DIV 50 % 20 AS py")
    return obs.where("px = 0").limit(1).drop("px", "py").crossJoin(pixels).coalesce(1).select(*obs.columns)


def assert_small_tasks(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 20 and max(sizes) <= 100


@pytest.mark.parametrize("query", [scenes_plans.scale_reflectance, scenes_plans.mask_nodata])
def test_distinct_observations_come_from_small_tasks(spark, scratch, monkeypatch, query):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    obs, scenes, grids = made_up(spark)
    for name, table in {"observations": pairs_of_rows(spark, obs), "scenes": scenes, "grids": grids}.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    assert_small_tasks(query(spark, scratch))


def test_cleaning_works_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    obs, scenes, grids = made_up(spark)
    assert_small_tasks(clean_observations(validate_observations(pairs_of_rows(spark, obs), scenes, grids), 2000))
