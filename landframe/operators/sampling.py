"""Exact, seeded, per-class sampling, splitting and fold assignment.

Every row gets a 63-bit hash of (salt, seed, row key); within a class, rows are ranked by that
hash. Ranking a whole class with one window would put the class in one task, so rows are first
cut into hash buckets of bounded size (the top bits of the hash, more bits for larger classes),
bucket counts give each bucket's offset within its class, and the window only runs within a
bucket. Ranks are exact, independent of partitioning, and reproducible from the seed.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKET_ROWS = 1_000_000
_HASH_MASK = 0x7FFFFFFFFFFFFFFF


def row_hash(keys, seed: int, salt: str):
    """Non-negative 63-bit hash of a row key, salted per use and seeded."""
    return F.xxhash64(F.lit(salt), F.lit(seed), *[F.col(k) for k in keys]).bitwiseAND(F.lit(_HASH_MASK))


def class_counts_local(df: DataFrame, by: str = "label") -> dict:
    """Rows per class as a dict (one row per class reaches the driver)."""
    return {r[by]: int(r["count"]) for r in df.groupBy(by).count().collect()}


def hash_rank(df: DataFrame, keys, by: str = "label", seed: int = 42, salt: str = "rank",
              counts: dict | None = None, max_rank: dict | None = None,
              bucket_rows: int = MAX_BUCKET_ROWS) -> DataFrame:
    """Add ``_rank``: the 1-based position of each row within its class by seeded hash order.

    With ``max_rank`` ({class: r}), buckets that start at or after rank r are dropped before
    the window, so only the rows that can rank <= r are sorted.
    """
    counts = counts if counts is not None else class_counts_local(df, by)
    bits = {c: max(0, math.ceil(math.log2(max(n, 1) / bucket_rows))) for c, n in counts.items()}
    bits_map = F.create_map(*[x for c, b in bits.items() for x in (F.lit(c), F.lit(b))])
    h = df.withColumn("_h", row_hash(keys, seed, salt)).withColumn(
        "_bits", F.coalesce(F.element_at(bits_map, F.col(by)), F.lit(0)))
    h = h.withColumn("_bucket", F.expr("shiftrightunsigned(_h, 63 - _bits)")).drop("_bits")
    sizes = h.groupBy(by, "_bucket").count()
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    if max_rank is not None:
        limit_map = F.create_map(*[x for c, r in max_rank.items() for x in (F.lit(c), F.lit(int(r)))])
        offsets = offsets.where(F.col("_offset") < F.coalesce(F.element_at(limit_map, F.col(by)), F.lit(0)))
    ranked = h.join(offsets, [by, "_bucket"], "inner")
    w = Window.partitionBy(by, "_bucket").orderBy("_h", *keys)
    return ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(w)).drop("_h", "_bucket", "_offset")


def balanced_sample(df: DataFrame, keys, classes, n: int = 10000, seed: int = 42, by: str = "label") -> DataFrame:
    """Exactly n rows of each class without replacement; n shrinks to the smallest class count.

    A class in ``classes`` with no rows raises ``ValueError`` naming it.
    """
    counts = class_counts_local(df, by)
    absent = [c for c in classes if counts.get(c, 0) == 0]
    if absent:
        raise ValueError(f"cannot draw a balanced sample: no rows of class {', '.join(map(str, absent))}")
    n_eff = min([n] + [counts[c] for c in classes])
    ranked = hash_rank(df.where(F.col(by).isin(*classes)), keys, by, seed, "balanced_sample",
                       counts={c: counts[c] for c in classes}, max_rank={c: n_eff for c in classes})
    return ranked.where(F.col("_rank") <= n_eff).drop("_rank")


def split_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: floor shares of ceil(test_size * N), remainder by largest fraction, ties by class."""
    total = sum(counts.values())
    t = math.ceil(round(test_size * total, 9))
    base = {c: (t * n) // total for c, n in counts.items()}
    rema = sorted(counts, key=lambda c: (-((t * counts[c]) % total), str(c)))
    for c in rema[: t - sum(base.values())]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, keys, test_size: float = 0.2, seed: int = 42, by: str = "label") -> DataFrame:
    """Add ``is_test``: per class, the quota of test rows chosen by seeded hash rank."""
    counts = class_counts_local(df, by)
    quotas = split_quotas(counts, test_size)
    ranked = hash_rank(df, keys, by, seed, "stratified_split", counts=counts)
    q = F.create_map(*[x for c, r in quotas.items() for x in (F.lit(c), F.lit(r))])
    return ranked.withColumn("is_test", F.col("_rank") <= F.element_at(q, F.col(by))).drop("_rank")


def stratified_folds(df: DataFrame, keys, k: int, seed: int = 42, by: str = "label") -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class, fold sizes differ by at most one."""
    ranked = hash_rank(df, keys, by, seed, "stratified_folds")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def encode_labels(df: DataFrame, label: str = "label", out: str = "class_code"):
    """(encoded DataFrame, labels) numbering labels in ascending text order from 0."""
    model = StringIndexer(inputCol=label, outputCol=out, stringOrderType="alphabetAsc").fit(df)
    return model.transform(df).withColumn(out, F.col(out).cast("int")), list(model.labels)
