"""Texture features against a plain version, over several tiles and with missing cells."""

import math
import random
from collections import Counter

import pytest

from landframe.operators import texture


def plain(cells, x, y):
    """Contrast, homogeneity, entropy and edge of one pixel of {(px, py): value or None}."""
    window = {(i, j): math.floor(100 * v + 1e-9) for i in range(x - 3, x + 4) for j in range(y - 3, y + 4)
              if (v := cells.get((i, j))) is not None}
    pairs = [(g, window[i + a, j + b]) for (i, j), g in window.items() for a in (-1, 0, 1) for b in (-1, 0, 1)
             if (a or b) and (i + a, j + b) in window]
    n, own = len(pairs), cells[x, y]
    out = [None] * 3 if not n else [
        sum((i - j) ** 2 for i, j in pairs) / n, sum(1 / (1 + (i - j) ** 2) for i, j in pairs) / n,
        -sum(c / n * math.log(c / n) for c in Counter(pairs).values())]
    if own is None:
        return [*out, None]
    at = lambda a, b: own if cells.get((x + a, y + b)) is None else cells[x + a, y + b]
    gx = sum(w * (at(1, k) - at(-1, k)) for k, w in ((-1, 1), (0, 2), (1, 1)))
    gy = sum(w * (at(k, 1) - at(k, -1)) for k, w in ((-1, 1), (0, 2), (1, 1)))
    return [*out, math.hypot(gx, gy)]


def test_matches_plain_version(spark, monkeypatch):
    monkeypatch.setattr(texture, "TILE", 8)
    rng = random.Random(4)
    cells = {(x, y): rng.choice([None, 0.29, 0.57, 0.3, rng.random()]) for x in range(21) for y in range(18) if rng.random() < 0.8}
    cells |= {(50, 50): 0.4, (60, 60): None} | {(x, y): 0.29 for x in range(80, 90) for y in range(9)}
    rows = [(p, *c, v) for p, shift in (("a", 0), ("b", 0.1)) for c, v in
            ((c, None if v is None else v + shift) for c, v in cells.items())]
    got = texture.texture_features(spark.createDataFrame(rows, "period string, px long, py long, B8 double")).collect()
    assert len(got) == len(rows)
    values = {p: {(x, y): v for q, x, y, v in rows if q == p} for p in "ab"}
    for r in got:
        for have, want in zip(r[3:], plain(values[r.period], r.px, r.py)):
            assert have is None if want is None else have == pytest.approx(want, abs=1e-9)
    assert next(tuple(r[3:]) for r in got if (r.period, r.px, r.py) == ("a", 85, 4)) == (0, 1, 0, 0)


def test_one_row_per_composite_row(spark, sf0001):
    from landframe.plans.composites import annual_composites
    from landframe.plans.texture import texture_features

    keys = ["period", "px", "py"]
    got, want = texture_features(spark, sf0001).select(keys), annual_composites(spark, sf0001).select(keys)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
