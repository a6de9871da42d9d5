"""Shared lines against a plain version, on made-up documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from landframe.llm import lines

SCHEMA = "doc_id long, text string, line string, high int"
BLANK = " \t\n\x0b\x0c\r"


def made_up_rows():
    rng = random.Random(3)
    menu = ["Home", " home\t", "HOME", "Éa", "éa", "", "  ", "\x85", "Terms of use"]
    rows = []
    for i in range(60):
        own = [f"line {rng.randint(0, 80)}" for _ in range(rng.randint(0, 12))]
        shared = ["the common line"] * rng.randint(0, 3) + rng.choices(menu, k=rng.randint(0, 3))
        text = own + shared
        rng.shuffle(text)
        rows.append((i, "\n".join(text)))
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "the common line\r\n" * 4_000), (None, "the common line\nx"),
             (None, "home\ny"), (5, "another text of five\nHome"), rows[7], rows[7]]
    return rows


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows, min_docs, first_stays=False):
    """Lines dropped of each distinct row."""
    held, first = defaultdict(set), {}
    for i, text in set(rows):
        for k, line in enumerate((text or "").split("\n")):
            held[lower(line).strip(BLANK)].add((i, text))
    gone = {key for key, docs in held.items() if key and len(docs) >= min_docs}
    return {(i, text): [lower(line).strip(BLANK) in gone for line in (text or "").split("\n")] for i, text in set(rows)}


@pytest.mark.parametrize("range_rows", [lines.RANGE_ROWS, 300])
def test_lines_of_many_documents_are_dropped(spark, monkeypatch, range_rows):
    monkeypatch.setattr(lines, "RANGE_ROWS", range_rows)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "guest", 1) for r in rows], SCHEMA).repartition(4)
    want = expected(rows, 10)
    assert any(map(any, want.values()))
    got = lines.with_bitmaps(docs, lines.line_bitmaps(docs)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    for r in got:
        gone = want[r.doc_id, r.text]
        assert (~lines.unpacked(r.keep, r.n_lines)).tolist() == gone and r.n_dropped == sum(gone)
        kept = "\n".join(x for x, g in zip((r.text or "").split("\n"), gone) if not g)
        assert lines.without_repeated_lines(r.text or "", r.n_lines, r.keep) == kept


def test_first_of_each_line_can_stay(spark, monkeypatch):
    monkeypatch.setattr(lines, "RANGE_ROWS", 40)
    rows = [(i, "Shared\nshared\nown %d" % i) for i in range(200)]
    docs = spark.createDataFrame([(*r, "", 1) for r in rows], SCHEMA)
    kept = {r.doc_id: np.flatnonzero(lines.unpacked(r.keep, 3)).tolist()
            for r in lines.line_bitmaps(docs, 2, first_stays=True).collect()}
    assert kept == {i: [0, 2] if i == 0 else [2] for i in range(200)}


def test_no_documents(spark):
    assert lines.line_bitmaps(spark.createDataFrame([], SCHEMA)).count() == 0
