"""Spelling variants against all pairs of a small made-up vocabulary."""

import random
import re
from collections import Counter

from landframe.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words():
    rng = random.Random(2)
    words = {"aaaaaaa": 900, "aaaaaaaa": 90, "aaaaaaaaa": 9, "abaaaaa": 900, "straßen": 5, "strassen": 700,
             "éééoooo": 3, "éééooooo": 30, "eééoooo": 30}
    for _ in range(40):
        word, n = "".join(rng.choices("abé", k=rng.randint(7, 9))), rng.choice([2, 3, 5000, 40_000])
        words[word] = n
        for _ in range(6):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "b", word[i] * 2]) + word[i + 1:]
            if len(word) >= 7:
                words.setdefault(word, rng.choice([2, 20, 200, 2000]))
    return words


def expected(words, ratio=10):
    best, rows = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        top = min(others, key=lambda v: (-words[v], v), default=None)
        best[w] = top if top and words[top] >= ratio * n else None
        rows[w] = len(others)
    out = set()
    for w, n in words.items():
        root = w
        while best[root]:
            root = best[root]
        out.add((w, best[w], root, n, rows[w], words.get(best[w])))
    return out


def test_variants_match_all_pairs(spark):
    words = made_up_words()
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)
    want = expected(words)
    assert any(form and root != form for _, form, root, *_ in want)
    assert {tuple(r) for r in spelling.variants(df).collect()} == want


def test_words_of_texts(spark):
    texts = ["Running running RUNNING runnin9", "Éclairs éclairs eclairs Éclairs", None, "", "x" * 50_000, "a b-c"] * 2
    rows = [(i % 3, t, "guest") for i, t in enumerate(texts)]
    got = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string, n string")).collect()}
    want = Counter()
    for t in texts:
        want.update("".join(c.lower() if c.isascii() else c for c in w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert got == want


def test_no_words(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).collect() == []
