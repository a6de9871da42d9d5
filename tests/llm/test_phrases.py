"""Phrases against a plain count of all neighbouring words, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from landframe.llm import phrases

SCHEMA = "text string, lang string, n int, word string"


def made_up_rows():
    rng = random.Random(8)
    words = ["new", "York", "city", "of", "the", "é", "日本", "A-b", "state", "x" * 300, "north", "sea"]
    rows = []
    for _ in range(300):
        text = []
        for _ in range(rng.randint(0, 40)):
            text += rng.choices([["New", "york", "city"], ["of", "the"], [rng.choice(words)]], [2, 3, 10])[0]
            text.append(rng.choice(["", "", "", "", ",", ".", "\n", "\t", "\r\n", ";"]))
        rows.append((" ".join(text), rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), (" , ", "de"), ("und here " * 12, "und")] + rows[:3]


def expected(rows, top, min_count=10):
    found = defaultdict(Counter)
    for text, lang in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        rows = []
        for p, a in f.items():
            if len(p) == 1 or a < min_count:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and n >= min_count and 100 * n >= 50 * a
                                   for q, n in f.items()):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((" ".join(p), a, left, right, total, score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, i + 1, *r) for i, r in enumerate(rows[:top])]
    return sorted(out)


@pytest.mark.parametrize("head, tile, top", [(phrases.HEAD, 9, 2000), (5, 9, 2000), (1 << 10, 1, 7), (1, 1, 2000)])
def test_phrases(spark, monkeypatch, head, tile, top):
    monkeypatch.setattr(phrases, "TILE", tile)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 900)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "guest") for r in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=top, head=head).collect())
    assert got == expected(rows, top) and len(got) > 10


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 3 * 10 ** 15 + 1, 9 * 10 ** 15 + 7, 4 * 10 ** 15 + 3
    row = spark.range(1).selectExpr(f"{a} a", f"{left} l", f"{right} r").select(phrases.score(1, "a", "l", "r").alias("s"))
    assert row.first().s.score == 10 ** 6 * a * a // (left * right)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
