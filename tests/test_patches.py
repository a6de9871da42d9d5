"""Outlines of patches: they enclose exactly their cells, turn at every point and have one ring per hole."""

from collections import defaultdict

import pytest

from landframe.operators import outlines, regions
from landframe.plans.patches import patches
from landframe.sources.tables import Grid
from tests.test_regions import cells, flood_fill

GRID = Grid("test", 32644, 500_000.0, 4_000_000.0, 10.0, -10.0, 1000, 1000, None)


def enclosed(rings):
    """Cells whose centre is inside by the even-odd rule, row by row."""
    crossings = defaultdict(list)
    for ring in rings:
        for (x, y), (x2, y2) in zip(ring, ring[1:]):
            for row in range(min(y, y2), max(y, y2)):
                crossings[row].append(x)
    return {(x, row) for row, xs in crossings.items() for a, b in zip(sorted(xs)[::2], sorted(xs)[1::2]) for x in range(a, b)}


def holes(body):
    """Number of side-linked sets of other cells that the body encloses."""
    xs, ys = [x for x, _ in body], [y for _, y in body]
    rest = {(x, y): 0 for x in range(min(xs) - 1, max(xs) + 2) for y in range(min(ys) - 1, max(ys) + 2) if (x, y) not in body}
    return len(set(flood_fill(rest).values())) - 1


@pytest.mark.parametrize("tile", [8, 64])
def test_outlines(spark, monkeypatch, cells, tile):
    monkeypatch.setattr(regions, "TILE", tile)
    monkeypatch.setattr(outlines, "BUCKET_CORNERS", 50)
    rows = [(*c, v) for c, v in cells.items()] + [(200, 3, None)]
    found = patches(spark.createDataFrame(rows, "px long, py long, label string").repartition(3), GRID).collect()
    want = defaultdict(set)
    for c, first in flood_fill(cells).items():
        want[first].add(c)
    assert {(r.first_px, r.py_min) for r in found} == want.keys() and len(found) == len(want)
    for r in found:
        body = want[r.first_px, r.py_min]
        rings = [[(round((p.x - GRID.x0) / 10), round((GRID.y0 - p.y) / 10)) for p in ring] for ring in r.geometry]
        assert (r.label, r.pixels, r.area_ha) == (cells[r.first_px, r.py_min], len(body), pytest.approx(len(body) / 100))
        assert enclosed(rings) == body and enclosed(rings[:1]) >= body
        assert len(rings) == 1 + holes(body)
        for ring in rings:
            assert ring[0] == ring[-1]
            level = [a[1] == b[1] for a, b in zip(ring, ring[1:])]
            assert all(a != b for a, b in zip(level, [*level[1:], level[0]]))


def test_no_classified_pixels(spark):
    assert patches(spark.createDataFrame([(1, 1, None)], "px long, py long, label string"), GRID).collect() == []
