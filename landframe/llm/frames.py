"""Shared plumbing of the text jobs: table readers, stored intermediates, bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.session import work_dir

SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    Used where a result is read more than once: it is computed once, cuts the lineage and
    outlives lost executors.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``limit`` bytes of text (one row at least).

    At the end, unused memory goes back to the system, since Python processes outlive their tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        del batch, size, group
    pa.default_memory_pool().release_unused()


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def table(batch_ids: pa.Array, **columns) -> pa.RecordBatch:
    """A record batch of ``doc_id`` and the named columns."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays([batch_ids, *arrays], names=["doc_id", *columns])


def doc_columns(docs: DataFrame) -> DataFrame:
    """Only the id and the text, so that further columns never clash with an operator's own."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names, with underscores before those that ``docs`` has a column of already."""
    taken = {c.lower() for c in docs.columns}
    width = max((len(c) - len(c.lstrip("_")) for c in docs.columns), default=0) + 1
    return ["_" * width + name if name.lower() in taken else name for name in names]


BUCKET_ROWS = 5_000
MAX_BUCKETS = 20_000


def id_edges(docs: DataFrame) -> np.ndarray:
    """Upper ends of ranges of ``doc_id`` with about equal numbers of rows.

    Estimated from a sample of ids, so that a later shuffle by range needs no second run of what
    comes before it. The ends only share out work; every id falls into some range.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
    rows = ids.count()
    buckets = min(MAX_BUCKETS, -(-rows // BUCKET_ROWS))
    if buckets < 2:
        return np.zeros(0, np.int64)
    sample = ids.sample(min(1.0, 100 * buckets / rows), seed=1).toPandas().doc_id.to_numpy()
    return np.unique(np.quantile(sample, np.arange(1, buckets) / buckets, method="nearest")).astype(np.int64)


def id_bucket(ids: pa.Array, edges: np.ndarray) -> pa.Array:
    """Number of the range each id falls into; null ids go to the first."""
    known = pc.fill_null(ids, np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    return pa.array(np.searchsorted(edges, known, "left"), pa.int32())
