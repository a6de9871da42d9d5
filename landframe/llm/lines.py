"""Lines that many documents share: navigation, notices, licence texts.

Lines are compared by a 128-bit hash of their text without white space at either end and without regard to the case
of A-Z. The hashes are partitioned by range and sorted by document and line number within each hash, so a line that a
third of all documents hold spreads over many ranges. Each range is read through once. A run of equal hashes that lies
inside it is settled there; only its first and last run may go on in the next range, and their few counts are added up
for all ranges. The result is one compressed bitmap of kept lines per document, not text.

Null and empty texts are one empty line. Empty lines are never dropped. Rows that agree in id and text count as one
document and get the same result; different texts with one id, or with a null id, count as documents of their own.
Very long texts only take more rows. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames

MIN_DOCS = 10
RANGE_ROWS = 1_000_000      # lines in a range, about
NO_ID = -(1 << 63)


def keys(text: bytes) -> list[bytes]:
    """What each line of a text is compared by."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _identified(docs: DataFrame) -> DataFrame:
    known = frames.doc_columns(docs)
    return known.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``line`` and its hash (``high``, ``low``) for all lines that are not empty.

    One more row per document, without a hash, holds the number of its lines.
    """
    def hashed(batches):
        for batch in frames.slices(batches):
            found, line, counts = [], [], []
            for text in frames.texts(batch):
                lines = keys(text.encode("utf-8", "replace"))
                some = [i for i, k in enumerate(lines) if k]
                found += [xxhash.xxh3_128_digest(lines[i]) for i in some]
                line += [*some, len(lines)]
                counts.append(len(some) + 1)
            ends = np.cumsum(counts) - 1
            digest = np.zeros((len(line), 2), np.int64)
            inner = np.ones(len(line), bool)
            inner[ends] = False
            digest[inner] = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            doc = np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), batch.column("version").take(pa.array(doc)),
                 pa.array(line, pa.int64()), *[pa.array(digest[:, i], mask=~inner) for i in (0, 1)]],
                ["doc_id", "version", "line", "high", "low"])

    return _identified(docs).mapInArrow(hashed, "doc_id long, version long, line long, high long, low long")


def repeated_lines(lines: DataFrame, min_docs: int = MIN_DOCS, first_stays: bool = False) -> DataFrame:
    """``doc_id``, ``version`` and ``line`` of the lines that at least ``min_docs`` documents hold.

    With ``first_stays``, the first line of each kind, by document and line number, is left out.
    """
    order = ["high", "low", "doc_id", "version", "line"]
    lines = lines.where("high IS NOT NULL").select(order)
    ranges = max(1, -(-lines.count() // RANGE_ROWS))

    def settled(batches):
        parts = [np.stack([c.to_numpy() for c in b.columns], 1) for b in batches if b.num_rows]
        if not parts:
            return
        rows = np.concatenate(parts)
        differs = np.concatenate([np.ones((1, 4), bool), rows[1:, :4] != rows[:-1, :4]])
        first = differs[:, :2].any(1)
        start = np.flatnonzero(first)
        size = np.diff(start, append=len(rows))
        docs = np.add.reduceat(differs.any(1).astype(np.int64), start)
        goes_on = np.zeros(len(start), bool)
        goes_on[[0, -1]] = True
        use = np.repeat(goes_on | (docs >= min_docs), size)
        if first_stays:
            use &= ~first | np.repeat(goes_on, size)
        further = np.repeat(goes_on, size)[use]
        columns = [pa.array(rows[use, i], mask=~further) if i < 2 else pa.array(rows[use, i]) for i in range(5)]
        docs = pa.array(np.where(first, np.repeat(docs, size), 0)[use])
        yield pa.RecordBatch.from_arrays([*columns, docs], [*order, "docs"])

    found = frames.stored(
        lines.repartitionByRange(ranges, "high", "low", "doc_id", "version").sortWithinPartitions(*order)
        .mapInArrow(settled, ", ".join(f"{c} long" for c in [*order, "docs"])), "repeated_lines")
    place = F.struct("doc_id", "version", "line")
    over_ranges = (found.where("high IS NOT NULL").groupBy("high", "low")
                   .agg(F.sum("docs").alias("all_docs"), F.min(place).alias("first"))
                   .where(F.col("all_docs") >= min_docs))      # two rows per range at most
    going_on = found.where("high IS NOT NULL").join(F.broadcast(over_ranges), ["high", "low"])
    if first_stays:
        going_on = going_on.where(place != F.col("first"))
    return found.where("high IS NULL").unionByName(going_on.select(found.columns)).select("doc_id", "version", "line")


def packed(keep: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(keep).tobytes())


def unpacked(bitmap: bytes, n: int) -> np.ndarray:
    """Whether each of ``n`` lines stays."""
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n).astype(bool)


def line_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, first_stays: bool = False) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``n_lines``, ``n_dropped`` and the bitmap ``keep`` of each document.

    A null id comes out as ``NO_ID``.
    """
    lines = frames.stored(hashed_lines(docs), "lines")
    dropped = repeated_lines(lines, min_docs, first_stays).withColumn("n_lines", F.lit(None).cast("long"))
    counts = lines.where("high IS NULL").select("doc_id", "version", F.lit(None).cast("long").alias("line"),
                                                F.col("line").alias("n_lines"))
    grouped = dropped.unionByName(counts).groupBy("doc_id", "version").agg(
        F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("dropped"))

    def bitmaps(batches):
        for batch in batches:
            keep = []
            for n, gone in zip(batch.column("n_lines").to_pylist(), batch.column("dropped")):
                stays = np.ones(n, bool)
                stays[gone.values.to_numpy()] = False
                keep.append(packed(stays))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], batch.column("dropped").value_lengths().cast(pa.int64()),
                 pa.array(keep, pa.binary())], ["doc_id", "version", "n_lines", "n_dropped", "keep"])

    return grouped.mapInArrow(bitmaps, "doc_id long, version long, n_lines long, n_dropped long, keep binary")


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all rows with the columns of their bitmap."""
    joined = _identified(docs).join(bitmaps, ["doc_id", "version"])
    return joined.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def without_repeated_lines(text: str, n_lines: int, keep: bytes) -> str:
    """The text without the lines that its bitmap drops."""
    stays = unpacked(keep, n_lines).tolist()
    return text if all(stays) else "\n".join(line for line, s in zip(text.split("\n"), stays) if s)


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the kept text for every document."""
    docs = frames.read_table(spark, data_dir, "documents")

    def digests(batches):
        for batch in frames.slices(batches):
            kept = [without_repeated_lines(*row) for row in zip(
                frames.texts(batch), batch.column("n_lines").to_pylist(), batch.column("keep").to_pylist())]
            yield frames.table(batch.column("doc_id"), n_lines=batch.column("n_lines"),
                               n_dropped=batch.column("n_dropped"),
                               kept_sha256=[sha256(t.encode("utf-8", "replace")).hexdigest() for t in kept])

    return with_bitmaps(docs, line_bitmaps(docs)).mapInArrow(
        digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
