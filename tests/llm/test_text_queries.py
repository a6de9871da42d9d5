"""Jobs on text against plain versions, from the tables they read to the rows they return."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from landframe.llm import frames, mixing, ordered_minhash, pii, toxicity

SCHEMA = "doc_id long, text string, source string"


def write_documents(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def plain_spans(text):
    """Base spans by plain patterns: candidates from left to right, kept if their digits fit."""
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, fits in kinds for m in re.finditer(pattern, text) if fits(m[0])]


def test_personal_data_matches_plain_patterns(spark, scratch):
    # Made-up fragments of addresses and numbers in random order; the card numbers are published test values.
    parts = ["a.b", "@", "x-y", ".", "org", " ", " ", "-", "+", "+1", "(555)", "010", "9999", "10.2.3.4", "256", "0007", "é", "😀", "\n",
             "4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111112", "bob@mail.example.com", "..", "1.2.3", "call", "٣"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)] + [None, "", "7" * 20_000, "a" * 20_000 + "@"]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(5, texts[5], None), (None, texts[6], None)]
    got = pii.personal_data(spark, write_documents(spark, scratch, rows)).collect()
    want = Counter()
    for i, text, _ in rows:
        spans = plain_spans(text or "")
        n = Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        want[i, n["email"], n["ip"], n["card"], n["phone"], digest] += 1
    assert Counter((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in got) == want


@pytest.mark.parametrize("bucket", [4, 5_000])
def test_edit_likeness_matches_plain_version(spark, scratch, monkeypatch, bucket):
    monkeypatch.setattr(frames, "BUCKET_ROWS", bucket)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "bé", "c😀", "dd", "e\n"], k=rng.randint(1, 60))) for _ in range(50)]
    rows = [(3 * i, t, None) for i, t in enumerate(texts)]
    rows += [(9, "tie", None), (9, texts[3], None), (200, texts[8], None), (7, None, None), (8, "", None), (None, "no id", None), (10, "word " * 9000, None)]
    got = ordered_minhash.edit_likeness(spark, write_documents(spark, scratch, rows)).collect()
    order = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    prints = lambda texts: ordered_minhash.signatures(texts)
    want, own = Counter(), prints([t for _, t in order])
    for k, (i, text) in enumerate(order):
        following, half = order[(k + 1) % len(order)][1], len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        other = prints([changed])[0]
        want[i, len(text), hashlib.sha256(changed.encode()).hexdigest(), own[k].tobytes().hex(), other.tobytes().hex(),
             float(np.mean(own[k] == other)), float(np.mean(own[k] == own[(k + 1) % len(order)]))] += 1
    assert Counter(tuple(r)[:7] for r in got) == want


def test_order_minhash_matches_plain_selection():
    """Each slot keeps the two runs of least hash, in text order: equal slots mean the same ordered pair of runs."""
    rng = random.Random(6)
    texts = [rng.choices("abcdefgh", k=rng.randint(3, 40)) for _ in range(30)]
    picked = []
    for text in texts:
        seen, runs = Counter(), []
        for pair in zip(text, text[1:]):
            runs.append((*pair, seen[pair]))
            seen[pair] += 1
        picked.append(set(itertools.combinations(runs, 2)))
    slots = ordered_minhash.signatures([" ".join(t) for t in texts])
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (slots[a] == slots[b]).any():
            assert picked[a] & picked[b]


def test_mix_order_places_documents_in_their_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 300)
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 20)
    rng = random.Random(5)
    rows = [(i, "x" * rng.randint(0, 400), rng.choice(["big"] * 6 + ["mid", "mid", "small", None])) for i in range(400)]
    rows += [(1000, None, "small"), (1001, "y" * 5000, "mid"), rows[0], rows[0]]
    got = mixing.mix_order(spark, write_documents(spark, scratch, rows)).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, s) for i, _, s in rows)
    size, sources, slots = {i: len(t or "") + 1 for i, t, _ in rows}, defaultdict(list), {}
    for r in got:
        sources[r.source].append(r)
    for source, found in sources.items():
        at, want = 0, []
        for r in sorted(found, key=lambda r: (r.place, r.doc_id)):
            want.append((r.doc_id, at // 300))
            at += size[r.doc_id]
        assert sorted(want) == sorted((r.doc_id, r.block) for r in found)
        of_block = {r.block: r.slot for r in found}
        assert all(of_block[r.block] == r.slot for r in found)
        assert [of_block[b] for b in sorted(of_block)] == sorted(set(of_block.values()))
        slots[source] = (of_block, -(-at // 300), at ** 0.5)
    taken = [s for of_block, *_ in slots.values() for s in of_block.values()]
    assert len(taken) == len(set(taken)) and max(taken) < sum(n for _, n, _ in slots.values())
    total = sum(w for *_, w in slots.values())
    first_out = min(n * total / w for _, n, w in slots.values()) - total / min(w for *_, w in slots.values())
    for of_block, _, w in slots.values():
        assert all(abs(b - s * w / total) < 1 for b, s in of_block.items() if s < first_out)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    rng = random.Random(2)
    word = lambda low, high: "".join(rng.choices("abc", k=rng.randint(low, high)))
    terms = [toxicity.Term(t, stem=rng.random() < 0.4, fuzzy=len(t) >= 5) for t in {word(3, 9) for _ in range(12)}]
    words = [word(1, 11) for _ in range(3000)]
    _, at, _, edits = toxicity.Automaton.build(terms).scan([" ".join(words)])
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    found = dict(zip(np.searchsorted(starts, at).tolist(), edits.tolist()))
    for k, w in enumerate(words):
        least = min(min(distance(w[:n], t.text) for n in (range(len(w) + 1) if t.stem else [len(w)])) + (0 if t.fuzzy or (
            w.startswith(t.text) if t.stem else w == t.text) else 9) for t in terms)
        assert found.get(k) == (least if least <= 1 else None), (w, terms)
