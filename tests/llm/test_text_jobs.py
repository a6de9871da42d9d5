"""Text jobs against brute-force versions, on made-up documents with odd rows among them."""

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from landframe.llm import (frames, markov, mixing, ordered_minhash, pieces, pii, repeats, simhash, token_files, toxicity,
                           vectors)

SCHEMA = "doc_id long, text string, source string, n_chars long, fp int, guest string"


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(70)
    texts = [text(rng.randint(1, 200)) for _ in range(60)]
    texts += [t + " " + passage + "\n" + text(9) for t in texts[:12]]
    texts += [t.replace(t.split()[0], "new", 1) for t in texts[40:50]] + texts[50:55]
    return texts + ["", " ", "one", "a  b\t \tc \n", "日本 語 é 😀", "x" * 30_000, text(6_000), "   lead", "Aa aA. aa"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", len(t), 1, "x") for i, t in enumerate(made_up_texts())]
    rows += [rows[3], rows[3], (None, "no id here", None, None, None, None), (500, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def components(n, linked):
    label = list(range(n))
    for a, b in itertools.combinations(range(n), 2):
        if linked(a, b) and label[a] != label[b]:
            old, new = label[a], label[b]
            label = [new if x == old else x for x in label]
    return label


def test_simhash(docs, rows):
    def fingerprint(text):
        words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps = [fingerprint(t) for _, t in rows]
    label = components(len(rows), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 3)
    least = {k: min((i for (i, _), x in zip(rows, label) if x == k and i is not None), default=None) for k in label}
    got = Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter((i, f, least[k]) for (i, _), f, k in zip(rows, fps, label))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_large_groups_of_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)
    rng = random.Random(1)
    fps = sorted({rng.choice([0, 1 << 50]) ^ sum(1 << rng.randrange(64) for _ in range(2)) for _ in range(150)})
    fps = [f for f in fps if f < 1 << 63]
    links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    at = {f: i for i, f in enumerate(fps)}
    found = {frozenset((at[r.a], at[r.b])) for r in links}
    want = components(len(fps), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 3)
    got = components(len(fps), lambda a, b: frozenset((a, b)) in found)
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


@pytest.mark.parametrize("most", [2_000, 1])
def test_repeated_passages(docs, rows, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_PASSAGES", most)
    first = {}
    for i, t in rows:
        words = t.encode().split()
        for k in range(len(words) - 49):
            if i is not None:
                key = tuple(words[k:k + 50])
                first[key] = min(first.get(key, i), i)
    want = Counter()
    for i, t in rows:
        words, gone = t.encode().split(), set()
        for k in range(len(words) - 49):
            if i is not None and first[tuple(words[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[i, len(words), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    got = repeats.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == want
    assert any(r.n_removed for r in got)


def test_token_files(docs, rows, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, file, f"{scratch}/tokens")
    got = token_files.read_tokens(docs.sparkSession, f"{scratch}/tokens").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(file)
    want = Counter((i, (*tokenizer.encode(t, add_special_tokens=False).ids, 0)) for i, t in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [0, *itertools.accumulate(len(r.ids) // 4 for r in got)][:-1]


def test_pieces_restore_texts(docs):
    out = pieces.encoded(docs, pieces.default_model())
    assert out.columns == [*docs.columns, "piece_ids", "restored"]
    assert out.where("NOT restored").count() == 0 and out.where("text <> '' AND size(piece_ids) = 0").count() == 0


def test_best_pieces():
    with open(pieces.default_model(), "rb") as f:
        table = pieces.PieceTable.load(f.read())
    score = dict(zip(table.ids.tolist(), table.scores.tolist()))
    known = {table.surface[i].decode().replace(" ", "▁"): s for i, s in score.items()}
    words = ["▁nation", "▁strings", "▁e", "trans", "▁unknowable"]
    for word, ids in zip(words, table.encode(words)):
        best = [0.0, *[-math.inf] * len(word)]
        for j in range(1, len(word) + 1):
            best[j] = max(best[i] + known.get(word[i:j], -math.inf) for i in range(j))
        assert sum(score[i] for i in np.frombuffer(ids, "<i4").tolist()) == best[-1]


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    text = ("code 555-010-1234 é bob.x+1@mail.example.com, a@b 10.0.0.256 10.2.3.4.5.6.7.8 card 4111 1111 1111 1111, 4111111111111112, "
            "+1 (555) 010-9999 IBAN GB82 WEST 1234 5698 7654 32 call 555-010-1234")
    found = [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text)]
    assert found == [("email", "bob.x+1@mail.example.com"), ("ip", "10.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "555-010-1234")]
    docs = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars int")
    out = {r.doc_id: r for r in pii.redacted(docs).collect()}
    assert "bob" not in out[1].text and "[EMAIL]" in out[1].text and out[1].n_chars == len(out[1].text)
    assert out[2].text is None and out[3].text == "clean"


def test_account_numbers_before_other_words():
    # Published example numbers; the sentence and the code before the last number are made up for the test.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "SE45 5000 0000 0583 9825 7466",
               "PL61 1090 1014 0000 0712 1981 2874", "GB82 WEST 1234 5698 7654 32"]
    text = "{} BIC CAIX, {} EUR 20, {} {} BANK, NR12 CODE {} EUR".format(*numbers)
    assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == numbers


def test_mix_stays_within_a_block():
    weights = {"a": 5.0, "b": 3.0, "c": 1.0}
    blocks = {"a": 900, "b": 70, "c": 2000}
    phases = mixing.schedule(weights, blocks)
    order = sorted((int(s), k) for k, n in blocks.items() for s in mixing.slot_of(k, np.arange(n), phases))
    assert [s for s, _ in order] == list(range(sum(blocks.values())))
    share = {k: w / sum(weights.values()) for k, w in weights.items()}
    used = Counter()
    for t, (_, k) in enumerate(order[:phases[1].start], 1):
        used[k] += 1
        assert all(abs(used[s] - t * w) < 1 for s, w in share.items())


def test_long_mix_keeps_exact_weights():
    weights = {f"s{i}": (i + 1) ** 0.5 for i in range(20)} | {"rare": 0.005, None: 0.3}
    total, length = sum(weights.values()), 40_000
    phases = mixing.schedule(weights, {s: int(w / total * length) + 2 for s, w in weights.items()})
    assert phases[1].start >= length
    for s, w in weights.items():
        slots = mixing.slot_of(s, np.arange(int(w / total * length)), phases)
        used = np.bincount(slots + 1, minlength=length + 1)[:slots.max(initial=0) + 1].cumsum()
        assert abs(used - np.arange(len(used)) * w / total).max() < 1


def test_mix_of_any_length_repeats_its_turns():
    weights = {"a": 0.5, "b": 0.3, "c": 0.19, "d": 0.01}
    blocks = {s: int(w * 10 ** 12) + 7 for s, w in weights.items()}
    phases = mixing.schedule(weights, blocks)
    assert sum(blocks.values()) == phases[-1].start + sum(phases[-1].last[s] - phases[-1].first[s] for s in phases[-1].last)
    for s, w in weights.items():
        last = np.arange(blocks[s] - 300, blocks[s] - 7)
        slots = mixing.slot_of(s, last, phases)
        assert (np.diff(slots) > 0).all() and abs(last - slots * w).max() < 1


def test_mix_places_every_row(docs):
    out = mixing.in_mix_order(docs)
    assert out.columns == docs.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))


def test_pipeline_keeps_mix_order_over_files(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        want = [r.doc_id for r in mixing.in_mix_order(docs).collect()]
        mix = frames.stored(corpus_pipeline.mix_sources(spark, docs, ""), "test_mix")
        out = frames.stored(corpus_pipeline.encode_pieces(spark, mix, ""), "test_pieces")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({os.path.getsize(f.removeprefix("file://")) for f in mix.inputFiles()}) > 1
    assert [r.doc_id for r in out.orderBy("mix_slot", "mix_place").collect()] == want


def test_pipeline_with_clashing_columns(spark, scratch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(80)]
    texts[40:60] = [t + " you utter 𝕥𝕣𝕒𝕤𝕙𝕪" for t in texts[40:60]]      # an insult in letters that dodge filters
    names = ["_id", "_at", "_hash", "_kept", "toxicity", "kept_id", "text_hash", "mixed_at", "_toxicity"]
    rows = [(i, t, "web", 1, *["own"] * len(names)) for i, t in enumerate([*texts, texts[0], None, "", "x@y.org"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, "
                                 + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(40 <= i < 60)) for i in range(80)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert all(set(r) == {"own"} for r in docs.select(*names).collect())
    want = {*range(40), *range(60, 80), 81, 83}     # null and empty texts are copies of each other
    assert {r.doc_id for r in docs.collect()} == want
    out = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in out.collect()} == want
    assert "@" not in "".join(r.restored for r in out.collect() if isinstance(r.restored, str))


def test_edit_likeness():
    rng = random.Random(2)
    text = [str(rng.randrange(10 ** 6)) for _ in range(400)]
    like = lambda a, b: float((a == b).mean())
    whole, typo, half, moved, other, none = ordered_minhash.signatures(
        [" ".join(t) for t in (text, text[:200] + ["x"] + text[201:], text[:200] + list(map(str, range(200))),
                               text[200:] + text[:200], list(map(str, range(400))), [])])
    assert like(whole, typo) > 0.8 > like(whole, half) > like(whole, other) == like(none, other) == 0
    assert like(whole, moved) < 0.8


@pytest.mark.parametrize("group", [vectors.GROUP, 7])
def test_vectors(spark, monkeypatch, group):
    monkeypatch.setattr(vectors, "GROUP", group)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    x = np.vstack([base, base[:30] + 0.12 * rng.standard_normal((30, 16)), base[:5], 2 * base[:3]])
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [math.nan] * 16, 1), (203, base[0].tolist(), None), (204, [None] * 16, 0),
           (205, [1.0], 0), (206, [], 0)]
    got = {r.vec_id: r for r in vectors.linked(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x)) % 60 % 2 == (np.arange(len(x)) % 60 % 2)[:, None])
    label = components(len(x), lambda a, b: near[a, b])
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == [label.index(k) for k in label]
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


@pytest.mark.parametrize("chunk_words", [markov.CHUNK_WORDS, 60])
def test_language_model(docs, rows, monkeypatch, chunk_words):
    monkeypatch.setattr(markov, "CHUNK_WORDS", chunk_words)
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    tokens = [[w for w in t.encode().lower().split()] + [None] for _, t in rows]
    count = Counter(w for (i, _), ws in zip(rows, tokens) if not held(i) for w in ws)
    total, kinds = sum(count.values()), len(count)
    from pyspark.sql import functions as F
    flag = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    got = markov.scored(docs.withColumn("held_out", flag)).collect()
    want = Counter((i, held(i), len(ws), sum(w in count for w in ws), total, round(sum(
        math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws), 4)) for (i, _), ws in zip(rows, tokens))
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_forward_and_expected_counts(monkeypatch):
    monkeypatch.setattr(markov, "STATES", 2)
    model = markov.Model.from_counts(np.random.default_rng(0).uniform(0, 5, 12), 3)
    text = np.array([0, 2, 1, 1])
    total, expected = 0.0, np.zeros(12)
    for z in itertools.product(range(2), repeat=4):
        p = model.start[z[0]] * model.emit[text[0], z[0]]
        for t in range(1, 4):
            p *= model.step[z[t - 1], z[t]] * model.emit[text[t], z[t]]
        total += p
        for i in (z[0], *(2 + 2 * a + b for a, b in zip(z, z[1:])), *(6 + 3 * s + w for s, w in zip(z, text))):
            expected[i] += p
    assert model.log10(text, np.array([4])) == pytest.approx([math.log10(total)])
    assert model.expected(text, np.array([4])) == pytest.approx(expected / total)


def test_segments_do_not_change_expected_counts(monkeypatch):
    rng = np.random.default_rng(1)
    counts = rng.uniform(0, 5, markov.STATES * (1 + markov.STATES + 6))
    model, lengths = markov.Model.from_counts(counts, 6), np.array([1, 50, 3, 7, 9, 4])
    text = rng.integers(0, 6, lengths.sum())
    whole = model.expected(text, lengths)
    monkeypatch.setattr(markov, "SEGMENT", 3)
    assert model.expected(text, lengths) == pytest.approx(whole)


def test_automaton_matches_edit_distance():
    terms = [toxicity.Term("stupid"), toxicity.Term("scum", fuzzy=False), toxicity.Term("lowei", stem=True)]
    words = ["stupid", "stupd", "stuppid", "stuqid", "stpd", "stupids", "scum", "scam", "loweisch", "loeisch", "low", "tupid"]
    text = " ".join(words)
    doc, at, term, edits = toxicity.Automaton.build(terms).scan([text])
    found = {text[a:].split()[0]: (terms[t].text, int(e)) for a, t, e in zip(at, term, edits)}
    assert found == {"stupid": ("stupid", 0), "stupd": ("stupid", 1), "stuppid": ("stupid", 1), "stuqid": ("stupid", 1),
                     "stupids": ("stupid", 1), "tupid": ("stupid", 1), "scum": ("scum", 0), "loweisch": ("lowei", 0),
                     "loeisch": ("lowei", 1)}


def test_lexicon_counts_copies_once(spark):
    # Made-up texts: insults among random words, and one long text with words of its own that is copied often.
    rng = random.Random(8)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(9))
    common, own = [word("aeioustrnl") for _ in range(200)], [word("bcdfghkmpvwz") for _ in range(700)]
    some = lambda *more: " ".join([*rng.choices(common, k=20), *more])
    texts = [(some(), 0) for _ in range(300)] + [(some(rng.choice(["trash", "loser"])), 1) for _ in range(60)]
    texts += [(" ".join(own), 1)] * 40
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int")
    insult, other, plain = toxicity.fit(docs, labels).score([some("trash"), some("loser"), some(*own[:20])])
    assert min(insult, other) >= toxicity.TOXIC_SCORE > plain


def test_lexicon_keeps_all_terms():
    words = [f"{a}{b}{c}xyz." for a, b, c in itertools.product("abcdefgh", repeat=3)]
    assert len(toxicity.choose_terms(dict.fromkeys(words, 10), {}, 100, 1000)) == len(words)


def test_toxicity_on_held_out_labels(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, sf).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    hits = Counter((r.toxic, r.predicted) for r in rows)
    assert hits[1, 1] >= 0.85 * (hits[1, 0] + hits[1, 1]) and hits[0, 1] <= 0.01 * (hits[0, 0] + hits[0, 1])


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(none, file, f"{scratch}/none")
    from pyspark.sql import functions as F
    for out in (simhash.without_near_duplicates(none), pii.redacted(none), mixing.in_mix_order(none),
                repeats.without_repeats(none), ordered_minhash.fingerprints(none),
                toxicity.score(none, toxicity.fit(none, labels)), pieces.encoded(none, pieces.default_model()),
                token_files.read_tokens(spark, f"{scratch}/none"), markov.scored(none.withColumn("held_out", F.lit(False))),
                vectors.linked(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert out.count() == 0
