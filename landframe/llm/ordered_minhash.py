"""Order MinHash: fingerprints whose likeness follows the edit distance of texts.

A text's runs of ``RUN_WORDS`` words are numbered by occurrence, so that repeats differ. For each slot
of the fingerprint a hash function picks the least ``PICKED`` of them; they are put back into the order of
the text and hashed together. Two texts agree in a slot if they share these runs in the same order.

Null and empty texts have no words and share one fingerprint. Texts of fewer words than a run count as
one run. Documents follow each other by falling id, nulls last, and by text where ids repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames
from landframe.llm.words import mix, word_hashes

RUN_WORDS = 2
PICKED = 2
SLOTS = 32
CELLS = 1 << 17

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * _ODD)


def runs(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words of one text, different for each occurrence."""
    n = max(1, len(words) - RUN_WORDS + 1)
    run = np.zeros(n, np.uint64)
    for k in range(min(RUN_WORDS, len(words))):
        run = run * _ODD + words[k:k + n]
    order = np.argsort(run, kind="stable")
    new = np.r_[True, np.diff(run[order]) > 0]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    occurrence = np.empty(n, np.uint64)
    occurrence[order] = np.arange(n) - first
    return mix(run + occurrence * _SEEDS[0])


def signature(words: np.ndarray) -> np.ndarray:
    """The slots of one text's fingerprint, from the hashes of its words."""
    if not len(words):
        return np.zeros(SLOTS, np.uint32)
    run = runs(words)
    picked = np.zeros((SLOTS, min(PICKED, len(run))), np.int64)
    rows = max(1, CELLS // len(run))
    for a in range(0, SLOTS, rows):
        value = (run ^ _SEEDS[a:a + rows, None]) * _ODD
        value ^= value >> np.uint64(32)
        for k in range(picked.shape[1]):
            at = value.argmin(1)
            picked[a:a + rows, k] = at
            value[np.arange(len(value)), at] = np.uint64(0xFFFFFFFFFFFFFFFF)
    picked.sort(axis=1)
    slot = np.zeros(SLOTS, np.uint64)
    for k in range(picked.shape[1]):
        slot = mix(slot * _ODD + run[picked[:, k]])
    return (slot >> np.uint64(32)).astype(np.uint32)


def signatures(texts: list[str]) -> np.ndarray:
    """Fingerprints of texts, one a row."""
    hashes, counts = word_hashes([t.encode("utf-8", "replace") for t in texts])
    ends = np.cumsum(counts)
    return np.stack([signature(hashes[e - n:e]) for e, n in zip(ends, counts)]) if len(texts) else np.zeros((0, SLOTS), np.uint32)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as hexadecimal text, of every row."""
    def hashed(batches):
        for batch in frames.slices(batches):
            yield frames.table(batch.column("doc_id"), fingerprint=pa.array(
                [s.tobytes().hex() for s in signatures(frames.texts(batch))], pa.string()))

    return frames.doc_columns(docs).mapInArrow(hashed, "doc_id long, fingerprint string")


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def beside_next(docs: DataFrame) -> DataFrame:
    """Rows sorted so that each is followed by the document after it; ``guest`` marks copies put there for that.

    Documents are dealt into ranges of ids. Each range also gets the first document of the next one.
    """
    edges = frames.id_edges(docs)
    for_ids = docs.select("doc_id").mapInArrow(
        lambda batches: (frames.table(b.column("doc_id"), bucket=frames.id_bucket(b.column("doc_id"), edges))
                         for b in batches), "doc_id long, bucket int")
    heads = {r.bucket: r.head for r in for_ids.groupBy("bucket").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads, reverse=True)
    guests: dict = {}
    for here, following in zip(order, order[1:] + order[:1]):
        guests.setdefault(heads[following], []).append(here)

    def dealt(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            own = frames.id_bucket(batch.column("doc_id"), edges)
            yield batch.append_column("bucket", own).append_column("guest", pa.array([False] * len(ids)))
            extra = [(i, b) for i, d in enumerate(ids) if d in guests for b in guests[d]]
            if extra:
                yield (batch.take(pa.array([i for i, _ in extra]))
                       .append_column("bucket", pa.array([b for _, b in extra], pa.int32()))
                       .append_column("guest", pa.array([True] * len(extra))))

    return (docs.mapInArrow(dealt, "doc_id long, text string, bucket int, guest boolean").repartition("bucket")
            .sortWithinPartitions("bucket", "guest", F.desc_nulls_last("doc_id"), "text"))


def edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    def compared(batches):
        carry = None
        for batch in frames.slices(batches):
            ids, guest, texts = batch.column("doc_id").to_pylist(), batch.column("guest").to_pylist(), frames.texts(batch)
            own = signatures(texts)
            if carry:
                ids, guest, texts = [carry[0], *ids], [carry[1], *guest], [carry[2], *texts]
                own = np.vstack([carry[3], own])
            carry = ids[-1], guest[-1], texts[-1], own[-1]
            rows = [i for i in range(len(ids) - 1) if not guest[i]]
            changed = [edited(texts[i], texts[i + 1]) for i in rows]
            other = signatures(changed)
            here, after = own[rows], own[[i + 1 for i in rows]]
            yield frames.table(
                pa.array([ids[i] for i in rows], pa.int64()),
                n_chars=pa.array([len(texts[i]) for i in rows], pa.int64()),
                edited_sha256=pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in changed], pa.string()),
                fingerprint=pa.array([s.tobytes().hex() for s in here], pa.string()),
                edited_fingerprint=pa.array([s.tobytes().hex() for s in other], pa.string()),
                near_edited=pa.array((here == other).mean(1), pa.float64()),
                near_next=pa.array((here == after).mean(1), pa.float64()))

    docs = frames.doc_columns(frames.read_table(spark, data_dir, "documents"))
    return beside_next(docs).mapInArrow(compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                  "edited_fingerprint string, near_edited double, near_next double")
