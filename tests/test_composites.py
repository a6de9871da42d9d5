import pytest
from pyspark.sql import functions as F

from landframe.operators import composite as C
from landframe.plans import composites as P
from landframe.plans import composites_sql as Q
from landframe.plans.composites import clear_observations_df
from landframe.sources.tables import Tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["clear_observations", "median_composite", "composite_depth", "band_percentiles",
                                  "annual_composites", "scene_clear_share", "mosaic"])
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(P, name)(spark, sf001), sf001, getattr(Q, name.upper() + "_SQL"))


def test_clamp_equals_annual(spark, sf0001):
    a = P.clamp_outliers(spark, sf0001)
    b = P.annual_composites(spark, sf0001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_median_percentile_clamp_edge_cases(spark):
    df = spark.createDataFrame([("p", 0, i, v) for i, v in enumerate([1.0, 2.0, 4.0, 10.0, None])],
                               "period string, px long, py long, B1 double")
    med = C.median_composite(df.withColumn("py", F.lit(0)), bands=("B1",)).first()
    assert med["B1"] == 3.0
    pct = C.band_percentiles(df, bands=("B1",)).first()
    assert pct["B1_p1"] == pytest.approx(1.03) and pct["B1_p99"] == pytest.approx(9.82)
    clamped = C.clamp_outliers(df, C.band_percentiles(df, bands=("B1",)), bands=("B1",)).orderBy("py").collect()
    vals = sorted((r["B1"] for r in clamped), key=lambda v: (v is None, v))
    assert vals[:4] == pytest.approx([1.03, 2.0, 4.0, 9.82]) and vals[4] is None


def test_first_valid_mosaic(spark):
    rows = [(1, 0, 0, None, 5.0), (2, 0, 0, 7.0, 9.0)]
    df = spark.createDataFrame(rows, "o long, px long, py long, B1 double, B2 double")
    r = C.first_valid_mosaic(df, "o", bands=("B1", "B2")).first()
    assert (r["B1"], r["B2"]) == (7.0, 5.0)


def test_approx_percentiles_within_rank_error(spark, sf001):
    approx = {r["period"]: r for r in P.approx_band_percentiles(spark, sf001).collect()}
    comp = P.median_composite(spark, sf001)
    for period in approx:
        vals = sorted(r["B4"] for r in comp.where(F.col("period") == period).select("B4").collect() if r["B4"] is not None)
        n = len(vals)
        for p, col in ((0.01, "B4_p1"), (0.99, "B4_p99")):
            v = approx[period][col]
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            target = (n - 1) * p
            assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_composite_plan_pushes_filters_and_avoids_python(spark, sf001):
    from landframe.sources.tables import Tables

    plan = P.clear_observations_df(Tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(cs_cdf,0.6)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_composite_shuffles_pixels_once(spark, sf001):
    """Pairing, dedup and median reuse one (px, py) partitioning: pixel data is shuffled once."""
    from landframe.sources.tables import Tables

    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = C.median_composite(P.clear_observations_df(Tables(spark, sf001)))._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
    pixel_shuffles = [l for l in plan.splitlines() if "Exchange hashpartitioning" in l and "px#" in l]
    assert len(pixel_shuffles) == 1 and "hashpartitioning(px#" in pixel_shuffles[0], pixel_shuffles


def test_region_clip_is_a_span_semi_join(spark, sf001):
    """The clip joins precomputed row spans; no per-row projection or polygon lambda on pixels."""
    from landframe.sources.tables import Tables

    plan = P.clear_observations_df(Tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    obs_filters = [l for l in plan.splitlines() if "Filter" in l and "ATANH" in l.upper() and "B1#" in l]
    assert not obs_filters
    assert "lambdafunction" not in "".join(l for l in plan.splitlines() if "B1#" in l and "Filter" in l)


def test_scenes_of_other_grids_stay_apart(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    scenes = tables.scenes
    one = clear_observations_df(tables).select("scene_id").first().scene_id
    for name in ("grids", "observations", "quality", "rois"):
        tables.read(name).write.parquet(f"{scratch}/{name}.parquet")
    scenes.withColumn("grid_id", F.when(F.col("scene_id") == one, "utm44n_20m").otherwise(F.col("grid_id"))).write.parquet(
        f"{scratch}/scenes.parquet")
    moved = clear_observations_df(Tables(spark, scratch))
    want = clear_observations_df(tables).where(F.col("scene_id") != one)
    assert moved.count() == want.count() and moved.exceptAll(want).count() == 0


def test_stored_composite_is_not_shuffled_again(spark, sf0001):
    comp = P.annual_composites_df(Tables(spark, sf0001))
    pixels = comp.groupBy("px", "py").agg(F.count("*").alias("n"))
    assert "Exchange hashpartitioning" not in pixels._jdf.queryExecution().executedPlan().toString()
    assert pixels.agg(F.sum("n")).first()[0] == comp.count() > 0
    assert not any(t.name.startswith("landframe_") for t in spark.catalog.listTables())
