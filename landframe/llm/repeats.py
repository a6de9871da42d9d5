"""Remove passages that an earlier document already holds, word for word.

Words are removed if a window of ``WINDOW`` words over them also starts in a document with a smaller
id. Every window is filed under its anchor, the least hash among its runs of ``RUN`` words, so equal windows have
equal anchors. Windows whose anchor no other document has cannot repeat. The others go, as passages around their
anchor, to the shard of that anchor. Each shard builds a compressed full-text index of its passages and
streams them through it. A window is looked up as five blocks of ten words; to find it at any place, the index
holds a passage's blocks in ten sequences, one for each offset.

Anchors too frequent for one shard are settled without an index, by grouping their windows by hash.
Exact copies are recognised first and not indexed. Null and empty texts have no words. Rows with a null
id are kept whole and never count as earlier. Repeated rows do not remove each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames
from landframe.llm.fm_index import FmIndex
from landframe.llm.words import mix, word_hashes

WINDOW = 50
BLOCK = 10
RUN = 8
MOST_PASSAGES = 2_000       # different ones around an anchor, in one shard
SHARD_PASSAGES = 20_000
PLACE_BITS = np.uint64(24)
SEGMENT = 1 << 23

_ODD = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Hashes of all runs of ``length`` items that lie ``step`` apart."""
    n = max(0, len(words) - (length - 1) * step)
    run = np.zeros(n, np.uint64)
    for k in range(length):
        run = run * _ODD + words[k * step:k * step + n]
    return mix(run)


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, number of windows) for each anchor of one text, in order."""
    run, windows = run_hashes(words, RUN), len(words) - WINDOW + 1
    width, chosen = WINDOW - RUN + 1, []
    for a in range(0, max(0, windows), SEGMENT):
        part = run[a:min(a + SEGMENT, windows) + width - 1]
        least = (part >> PLACE_BITS << PLACE_BITS) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        chosen.append((least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64) + a)
    if not chosen:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    at = np.concatenate(chosen)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return run[at[first]].view(np.int64), first.astype(np.int32), np.diff(first, append=len(at)).astype(np.int32)


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def survey(docs: DataFrame) -> DataFrame:
    """Of every text: its hash, number of words, digest and anchors."""
    def surveyed(batches):
        for batch in frames.slices(batches):
            texts = [t.encode("utf-8", "replace") for t in frames.texts(batch)]
            hashes, counts = word_hashes(texts)
            ends = np.cumsum(counts)
            found = [anchors(hashes[e - n:e])[0] for e, n in zip(ends, counts)]
            yield frames.table(batch.column("doc_id"), text_hash=batch.column("text_hash"),
                               n_words=pa.array(counts, pa.int64()),
                               whole=pa.array([digest(t.split()) for t in texts], pa.string()),
                               anchors=pa.array(found, pa.list_(pa.int64())))

    return docs.mapInArrow(surveyed, "doc_id long, text_hash long, n_words long, whole string, anchors array<long>")


def passages(suspects: DataFrame) -> DataFrame:
    """The passage around each shared anchor: hashes of its blocks of ``BLOCK`` words, one for each word."""
    def cut(batches):
        for batch in frames.slices(batches):
            hashes, counts = word_hashes([t.encode("utf-8", "replace") for t in frames.texts(batch)])
            ends, rows = np.cumsum(counts), []
            for row, (e, n) in enumerate(zip(ends, counts)):
                words = hashes[e - n:e]
                blocks, shared = run_hashes(words, BLOCK), batch.column("shared")[row].values.to_numpy()
                anchor, first, windows = anchors(words)
                for k in np.flatnonzero(np.isin(anchor, shared)):
                    rows.append((row, anchor[k], first[k],
                                 blocks[first[k]:first[k] + windows[k] + WINDOW - BLOCK].tobytes()))
            which, anchor, first, blocks = zip(*rows) if rows else ((), (), (), ())
            which = pa.array(which, pa.int64())
            yield frames.table(batch.column("doc_id").take(which), text_hash=batch.column("text_hash").take(which),
                               anchor=pa.array(anchor, pa.int64()), first=pa.array(first, pa.int32()),
                               blocks=pa.array(blocks, pa.binary()))

    return suspects.mapInArrow(cut, "doc_id long, text_hash long, anchor long, first int, blocks binary")


def repeated_windows(shard: pd.DataFrame) -> pd.DataFrame:
    """Windows of a shard's passages that also start in a document with a smaller id."""
    blocks = [np.frombuffer(b, np.uint64) for b in shard.blocks]
    length = np.array([len(b) for b in blocks])
    known, symbol = np.unique(np.concatenate(blocks), return_inverse=True)
    symbol = symbol.astype(np.int64) + 1
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(blocks)), length)
    place = np.arange(len(symbol)) - start[row]
    doc = shard.doc_id.to_numpy()
    # A passage's blocks by offset, then place; a separator goes before each sequence.
    order = np.lexsort((place, place % BLOCK, row))
    new = np.flatnonzero(place[order] < BLOCK)
    index = FmIndex(np.insert(symbol[order], new, 0), np.insert(doc[row[order]], new, doc[row[order]][new]), len(known))
    window = np.flatnonzero(place < (length - (WINDOW - BLOCK))[row])
    low, high = index.search(symbol[window[:, None] + np.arange(0, WINDOW, BLOCK)])
    earlier = np.zeros(len(window), bool)
    some = low < high
    earlier[some] = index.least_owner(low[some], high[some]) < doc[row[window[some]]]
    return runs_of(row[window[earlier]], place[window[earlier]], shard)


def runs_of(row: np.ndarray, place: np.ndarray, shard: pd.DataFrame) -> pd.DataFrame:
    """Windows that follow each other within a passage, as one stretch of first words."""
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    of = row[new]
    first = shard["first"].to_numpy()[of] + place[new]
    return pd.DataFrame({"doc_id": shard.doc_id.to_numpy()[of], "text_hash": shard.text_hash.to_numpy()[of],
                         "first": first.astype(np.int32), "windows": np.diff(new, append=len(row)).astype(np.int32)})


def repeated_frequent_windows(frequent: DataFrame) -> DataFrame:
    """The same for passages of very frequent anchors: their windows are grouped by hash."""
    def windows(batches):
        for batch in batches:
            found = [run_hashes(np.frombuffer(b, np.uint64), WINDOW // BLOCK, BLOCK) for b in batch.column("blocks").to_pylist()]
            size = np.array([len(f) for f in found], np.int64)
            row = np.repeat(np.arange(len(found)), size)
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            first = batch.column("first").to_numpy()[row] + place
            which = pa.array(row)
            yield frames.table(batch.column("doc_id").take(which), text_hash=batch.column("text_hash").take(which),
                               first=pa.array(first, pa.int32()),
                               window=pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))

    rows = frequent.mapInArrow(windows, "doc_id long, text_hash long, first int, window long")
    least = rows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    return rows.join(least, "window").where("least < doc_id").select(
        "doc_id", "text_hash", "first", F.lit(1).alias("windows"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``text_hash`` of every row."""
    docs = frames.doc_columns(docs).withColumn("text_hash", F.xxhash64("text"))
    known = frames.stored(survey(docs), "survey")
    classes = known.groupBy("text_hash").agg(F.min("doc_id").alias("least"))
    firsts = known.where("n_words >= %d" % WINDOW).join(classes, "text_hash").where("doc_id = least")
    found = firsts.select("doc_id", "text_hash", F.explode("anchors").alias("anchor"))
    shared = frames.stored(found.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("anchor"), "anchors")
    wanted = found.join(shared, "anchor").groupBy("doc_id", "text_hash").agg(F.collect_set("anchor").alias("shared"))
    suspects = frames.stored(docs.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"]), "suspects")
    cut = frames.stored(passages(suspects).withColumn("passage", F.xxhash64("anchor", "blocks")), "passages")
    least = cut.groupBy("anchor", "passage").agg(F.min("doc_id").alias("least"))
    least = least.join(least.groupBy("anchor").agg(F.count("*").alias("n")), "anchor").drop("anchor")
    cut = frames.stored(cut.join(least, "passage"), "passages")
    # A passage that an earlier document has as a whole needs no search; the others are searched and indexed.
    windows = (F.length("blocks") / 8 - (WINDOW - BLOCK)).cast("int")
    whole = cut.where("least < doc_id").select("doc_id", "text_hash", "first", windows.alias("windows"))
    new = cut.where("least = doc_id")
    shards = max(1, -(-new.count() // SHARD_PASSAGES))
    some = new.where(F.col("n") <= MOST_PASSAGES).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    stretches = whole.unionByName(some.groupBy("shard").applyInPandas(
        repeated_windows, "doc_id long, text_hash long, first int, windows int")).unionByName(
        repeated_frequent_windows(new.where(F.col("n") > MOST_PASSAGES)))
    per_text = stretches.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "windows")).alias("cuts"))

    def trimmed(batches):
        for batch in frames.slices(batches):
            removed, kept = [], []
            for text, cuts in zip(frames.texts(batch), batch.column("cuts")):
                words = text.encode("utf-8", "replace").split()
                first, windows = (cuts.values.field(k).to_numpy() for k in (0, 1))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + windows + WINDOW - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed.append(int(gone.sum()))
                kept.append(digest([w for w, g in zip(words, gone.tolist()) if not g]))
            yield frames.table(batch.column("doc_id"), text_hash=batch.column("text_hash"),
                               removed=pa.array(removed, pa.int64()), kept=pa.array(kept, pa.string()))

    partly = suspects.select("doc_id", "text_hash", "text").join(per_text, ["doc_id", "text_hash"]).mapInArrow(
        trimmed, "doc_id long, text_hash long, removed long, kept string")
    copy = F.coalesce((F.col("doc_id") > F.col("least")) & (F.col("n_words") >= WINDOW), F.lit(False))
    return (known.drop("anchors").join(classes, "text_hash").join(partly, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept", "whole")).alias("kept_sha256"),
        "text_hash"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    return without_repeats(frames.read_table(spark, data_dir, "documents")).drop("text_hash")
