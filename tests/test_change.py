"""Change between class maps and land cover of regions, against plain counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.plans import change
from landframe.sources.tables import Grid

GRID = Grid("g", 32644, 500_000.0, 2_000_000.0, 10.0, -10.0, 60, 50, None)


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(4)
    return {(p, x, y): rng.choice(["Barren", "Vegetation", "Water"]) for p in ("2019", "2024") for x in range(60)
            for y in range(50) if rng.random() < 0.9}


@pytest.fixture(scope="module")
def maps(spark, cells):
    return spark.createDataFrame([(*k, v) for k, v in cells.items()], "period string, px long, py long, label string").cache()


def test_change_matrix(maps, cells):
    want = Counter((a, cells["2024", x, y]) for (p, x, y), a in cells.items() if p == "2019" and ("2024", x, y) in cells)
    rows = {(r.from_label, r.to_label): r for r in change.change_matrix(change.change_map(maps, "2019", "2024")).collect()}
    assert len(rows) == 16
    for (a, b), r in rows.items():
        total = sum(n for (x, _), n in want.items() if x == a)
        assert r.pixels == want[a, b] and r.area_ha == pytest.approx(0.01 * want[a, b])
        assert r.share == (pytest.approx(want[a, b] / total) if total else None)


def square(x0, y0, x1, y1):
    """Closed ring around cells x0..x1 - 1, y0..y1 - 1 of the grid."""
    at = lambda x, y: (GRID.x0 + x * GRID.dx, GRID.y0 + y * GRID.dy)
    return [at(x0, y0), at(x1, y0), at(x1, y1), at(x0, y1), at(x0, y0)]


def test_region_cover(spark, maps, cells):
    boxes = {1: [((0, 0, 20, 20), (5, 5, 9, 9)), ((15, 10, 30, 25), None)], 2: [((10, 10, 12, 12), None)], 3: [((90, 0, 95, 9), None)]}
    rows = [(i, f"r{i}", 32644, [[square(*outer)] + ([square(*hole)] if hole else []) for outer, hole in parts])
            for i, parts in boxes.items()]
    regions = spark.createDataFrame(rows, S.ROIS)
    holds = lambda b, x, y: b is not None and b[0] <= x < b[2] and b[1] <= y < b[3]
    want = Counter((i, p, label) for (p, x, y), label in cells.items() for i, parts in boxes.items()
                   if any(holds(outer, x, y) and not holds(hole, x, y) for outer, hole in parts))
    got = change.region_cover(maps, regions, GRID, ("2019", "2024")).collect()
    assert len(got) == 24
    for r in got:
        total = sum(n for (i, p, _), n in want.items() if (i, p) == (r.roi_id, r.period))
        assert r.pixels == want[r.roi_id, r.period, r.label]
        assert r.share == (pytest.approx(r.pixels / total) if total else None)


def test_change_of_a_folder(spark, sf001, scratch):
    rows = change.landcover_change(spark, sf001, out_dir=f"{scratch}/change").collect()
    written = spark.read.parquet(f"{scratch}/change")
    assert len(rows) == 16 and sum(r.pixels for r in rows) == written.count() > 0
    assert all(r.pixels == written.where((F.col("from_label") == r.from_label) & (F.col("to_label") == r.to_label)).count()
               for r in rows)
