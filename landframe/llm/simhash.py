"""SimHash near-duplicates: fingerprints of word shingles that differ in a few bits.

Fingerprints are cut into blocks. Two that differ in at most ``max_bits`` bits agree in all but
that many blocks, so they share at least one pair of whole blocks; fingerprints are joined on these
pairs and verified by their Hamming distance.

Null and empty texts have fingerprint zero and are linked like any other. Rows with a null id get a
fingerprint and the component of their near-duplicates, but never name a component; it is null where
all members lack an id. Repeated rows fall into one component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames
from landframe.operators.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
GROUP = 1024    # fingerprints compared at once; larger groups are compared slice by slice

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half the shingle hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of the text and the fingerprint ``fp`` (the 64 bits as a long) of every row."""
    def hashed(batches):
        for batch in frames.slices(batches):
            fps = np.array([fingerprint(t, width) for t in frames.texts(batch)], np.uint64)
            yield frames.table(batch.column("doc_id"), text_hash=batch.column("text_hash"), fp=fps.view(np.int64))

    return frames.doc_columns(docs).withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        hashed, "doc_id long, text_hash long, fp long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of all pairs of blocks, when 64 bits are cut into two blocks more than bits may differ."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def spanning_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected by pairs within ``max_bits``: at most one a fingerprint."""
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= max_bits
    label = np.arange(len(fps))
    while True:
        least = np.where(near, label, len(fps)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(fps))
    return fps[moved], fps[label[moved]]


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all near ones.

    Groups of equal blocks above ``GROUP`` fingerprints are dealt into slices, and every two slices
    meet in one group, so that no task holds a whole group and no near pair is missed.
    """
    masks = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in block_masks(max_bits)])
    keyed = fps.select("fp", F.posexplode(masks).alias("mask", "block"))
    large = keyed.groupBy("mask", "block").count().where(F.col("count") > GROUP)
    slice_count = F.coalesce(F.ceil(F.col("count") / (GROUP // 2)), F.lit(1))
    dealt = (keyed.join(large, ["mask", "block"], "left").withColumn("n", slice_count.cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("n")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))))
    groups = (dealt.groupBy("mask", "block", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
              .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps"))

    def linked(batches):
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            lists = batch.column("fps")
            values = lists.flatten().to_numpy()
            ends = np.cumsum(lists.value_lengths().to_numpy())
            size = np.diff(ends, prepend=0)
            first = (ends - size)[size == 2]
            x, y = values[first], values[first + 1]
            close = np.bitwise_count(x ^ y) <= max_bits
            a.append(x[close])
            b.append(y[close])
            for end, n in zip(ends[size > 2], size[size > 2]):
                x, y = spanning_links(values[end - n:end], max_bits)
                a.append(x)
                b.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return groups.mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row.

    ``component`` is a fingerprint that names the component, ``component_id`` the least id in it.
    """
    found = frames.stored(fingerprints(docs, width), "simhash")
    classes = found.groupBy("fp").agg(F.min("doc_id").alias("least"))
    near = components(near_links(classes.select("fp"), max_bits))
    member = classes.join(near, classes.fp == near.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    return found.join(member.select("fp", "component").join(least, "component"), "fp")


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component: the one with the least id and, where that repeats, the least text hash."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    id_, hash_, own = frames.unused(docs, "kept_id", "kept_hash", "text_hash")
    kept = near_duplicates(docs, width, max_bits).groupBy("component").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias(id_), F.col("first.text_hash").alias(hash_))
    keyed = docs.withColumn(own, F.xxhash64(F.col("text").cast("string")))
    same = (F.col(own) == F.col(hash_)) & F.col("doc_id").eqNullSafe(F.col(id_))
    return keyed.join(kept, same).dropDuplicates(["doc_id", own]).drop(id_, hash_, own)


def hexadecimal(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(frames.read_table(spark, data_dir, "documents")).select(
        "doc_id", hexadecimal(F.col("fp")).alias("fingerprint"), "component_id")
