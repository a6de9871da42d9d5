"""Scene offsets against a least-squares fit over all pairs of observations."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from landframe.operators import levelling


def test_offsets_match_fit_over_pairs(spark, monkeypatch):
    monkeypatch.setattr(levelling, "TILE", 4)
    rng = random.Random(7)
    areas = {1: range(0, 12), 2: range(8, 20), 3: range(15, 24), 7: range(40, 50), 8: range(45, 52), 9: range(70, 73)}
    rows = [("2019", s, x, y, rng.choice([None, rng.random()]), 0.1 * s) for s, xs in areas.items() for x in xs for y in range(5)]
    rows += [("2024", 1, 0, 0, 0.3, None), ("2024", 2, 0, 0, 0.1, None), ("2024", 1, 9, 0, None, None)]
    clear = spark.createDataFrame(rows, "period string, scene_id long, px long, py long, B1 double, B2 double")
    offsets = levelling.scene_offsets(clear, ("B1", "B2"))
    got = {(r.period, r.band, r.scene_id): (r.pixels, r.offset) for r in offsets.collect()}

    scenes, seen, count = sorted(areas), defaultdict(list), defaultdict(int)
    for period, s, x, y, value, _ in rows:
        if period == "2019" and value is not None:
            seen[x, y].append((scenes.index(s), value))
            count[s] += 1
    left, right = [], []
    for here in seen.values():
        for (a, u), (b, v) in itertools.combinations(here, 2):
            left.append([(k == a) - (k == b) for k in range(len(scenes))])
            right.append(u - v)
    want = np.linalg.lstsq(np.array(left, float), np.array(right), rcond=None)[0]    # the shortest fit: groups add up to 0
    for s, o in zip(scenes, want):
        assert got["2019", "B1", s] == (count[s], pytest.approx(o, abs=1e-9))
    assert [got["2019", "B2", s][1] for s in scenes] == pytest.approx([-0.1, 0, 0.1, -0.05, 0.05, 0], abs=1e-9)
    assert {k: v for k, v in got.items() if k[0] == "2024"} == {
        ("2024", "B1", 1): (1, pytest.approx(0.1)), ("2024", "B1", 2): (1, pytest.approx(-0.1))}

    flat = levelling.levelled(clear, offsets, ("B1", "B2"))
    assert flat.columns == clear.columns and flat.count() == len(rows)
    flat = {(r.period, r.scene_id, r.px, r.py): r.B1 for r in flat.collect()}
    for period, s, x, y, value, _ in rows:
        assert flat[period, s, x, y] == (None if value is None else pytest.approx(value - got[period, "B1", s][1]))


def test_offset_follows_a_brighter_scene(spark, sf0001):
    from pyspark.sql import functions as F
    from landframe.plans.composites import clear_observations
    from landframe.session import reliable_checkpoint

    clear = reliable_checkpoint(clear_observations(spark, sf0001).select("period", "scene_id", "px", "py", "B4"))
    scene = clear.groupBy("scene_id").count().orderBy(F.desc("count")).first().scene_id
    brighter = clear.withColumn("B4", F.col("B4") + F.when(F.col("scene_id") == scene, 0.05).otherwise(0.0))
    before, after = ({r.scene_id: r.offset for r in levelling.scene_offsets(c, ("B4",)).collect()} for c in (clear, brighter))
    moved = {s: after[s] - before[s] for s in before}
    rest = {round(m, 9) for s, m in moved.items() if s != scene and abs(m) > 1e-12}
    assert len(rest) == 1 and moved[scene] - rest.pop() == pytest.approx(0.05)
