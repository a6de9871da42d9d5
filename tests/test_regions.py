"""Connected regions against a flood fill, with regions that wind through many tiles."""

import random

import pytest

from landframe.operators import regions
from landframe.plans import water


def flood_fill(cells):
    """Region of each cell of {(px, py): value}, named by its first cell in row order."""
    found = {}
    for start in sorted(cells, key=lambda c: (c[1], c[0])):
        queue = [start] if start not in found else []
        while queue:
            x, y = queue.pop()
            if (x, y) in found:
                continue
            found[x, y] = start
            queue += [c for c in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)) if cells.get(c) == cells[start]]
    return found


def winding(size):
    """One river that fills every other row, turning at alternate ends, over all tiles."""
    rows = {(x, y) for y in range(0, size, 2) for x in range(size)}
    return rows | {(size - 1 if y % 4 == 1 else 0, y) for y in range(1, size - 1, 2)}


@pytest.fixture(params=["random", "winding"])
def cells(request):
    rng = random.Random(1)
    if request.param == "winding":
        return dict.fromkeys(winding(41), "w")
    return {(x, y): rng.choice("ab") for x in range(40) for y in range(33) if rng.random() < 0.8}


def test_regions_match_flood_fill(spark, monkeypatch, cells):
    monkeypatch.setattr(regions, "TILE", 8)
    df = spark.createDataFrame([(*c, v) for c, v in cells.items()], "px long, py long, kind string").repartition(3)
    want = flood_fill(cells)
    got = {(r.px, r.py): (r.region % regions.ROW, r.region // regions.ROW) for r in regions.connected_regions(df, "kind").collect()}
    assert got == want


def test_bodies(spark, monkeypatch, cells):
    monkeypatch.setattr(regions, "TILE", 8)
    index = {c: 0.4 for c, v in cells.items() if v != "b"}
    dry = [(100, 100, 0.0), (101, 100, 1e-10), (102, 100, None), (103, 100, -0.5)]
    df = spark.createDataFrame([(*c, v) for c, v in index.items()] + dry, "px long, py long, MNDWI double")
    want = {}
    for c, first in flood_fill(dict.fromkeys(index, 1)).items():
        want.setdefault(first, []).append(c)
    got = {(r.first_px, r.py_min): r for r in water.bodies(df).collect()}
    assert got.keys() == want.keys() and sum(r.pixels for r in got.values()) == len(index)
    for first, body in want.items():
        r, xs, ys = got[first], [x for x, _ in body], [y for _, y in body]
        assert (r.pixels, r.px_min, r.px_max, r.py_max) == (len(body), min(xs), max(xs), max(ys))
        assert r.area_ha == pytest.approx(0.01 * len(body))


def test_no_water(spark):
    assert water.bodies(spark.createDataFrame([(1, 1, -0.2)], "px long, py long, MNDWI double")).collect() == []


def test_water_bodies_cover_all_water(spark, sf001):
    from landframe.plans.images import mndwi

    assert water.water_bodies(spark, sf001).groupBy().sum("pixels").first()[0] == mndwi(spark, sf001).where("MNDWI > 1e-9").count()
