"""Phrases whose words occur together far more often than their parts suggest.

Words are ranked by frequency and pairs of ranks are dealt into square tiles. Tiles with many pairs are counted in
dense tables by direct address, the others as sorted coordinates. Frequent pairs are then ranked in turn and take the
place of the first word, which gives phrases of three words. Only phrases that can reach the least count are counted:
all their parts must reach it. Every task adds up its own texts first, so a phrase that is everywhere costs one row a
task. The most frequent ``HEAD`` words and pairs go to all tasks; rarer ones are counted as coordinates of hashes.

Everything is counted per language. Null texts count as empty and a null language as ``und``. Repeated rows count as
often as they occur, ids are not looked at. Very long texts are read whole. An empty table gives an empty result.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landframe.llm import frames
from landframe.llm.words import hashes_at, mix

MIN_COUNT = 10
PHRASES = 2_000             # phrases reported for each language
INSIDE_SHARE = 50           # a phrase gives way to a longer one with this many hundredths of its count
HEAD = 1 << 20              # words, and pairs, that are ranked and sent to all tasks
TILE = 9                    # bits of a rank within a tile
CHUNK_WORDS = 3_000_000     # words whose phrases a task adds up before it returns them
RARE = -1

_KIND = np.zeros(256, np.int8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def worded(texts: list[str], langs: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, start and end of each word, its hash within its language, and whether the next word follows."""
    parts = [t.encode("utf-8", "replace").lower() for t in texts]
    joined = b"\n".join([*parts, b""])
    data = np.frombuffer(joined, np.uint8)
    kind = _KIND[data]
    edge = np.flatnonzero(np.diff(kind > 0, prepend=True))
    start, end = edge[::2], edge[1::2]
    piece = np.searchsorted(np.flatnonzero(kind == 2), start)
    text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), start, "right")
    names = [lang.encode() for lang in langs]
    ends = np.cumsum([len(n) for n in names])
    lang = hashes_at(np.frombuffer(b"".join(names) or b"-", np.uint8), ends - [len(n) for n in names], ends)
    code = mix(hashes_at(data, start, end) ^ mix(lang)[text]) if len(start) else np.zeros(0, np.uint64)
    return joined, start, end, code.view(np.int64), np.append(piece[1:] == piece[:-1], False)[:len(start)]


@dataclass
class Ranks:
    """Units by falling frequency. ``complete`` tells that all others are too rare to matter."""

    units: np.ndarray
    complete: bool

    def __post_init__(self):
        self.order = np.argsort(self.units).astype(np.int32)
        self.sorted = self.units[self.order]

    def __reduce__(self):
        """Travel without what can be worked out again."""
        return Ranks, (self.units, self.complete)

    def __call__(self, units: np.ndarray) -> np.ndarray:
        """Rank of each unit; ``RARE``, or the number of ranks where it may still be frequent."""
        other = RARE if self.complete else len(self.units)
        if not len(self.units):
            return np.full(len(units), other)
        at = np.minimum(np.searchsorted(self.sorted, units), len(self.units) - 1)
        return np.where(self.sorted[at] == units, self.order[at], other).astype(np.int64)


def coordinates(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the columns, sorted, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.flatnonzero(reduce(np.logical_or, (np.diff(c, prepend=c[:1] + 1) != 0 for c in columns)))
    return [c[new] for c in columns], np.diff(new, append=len(order))


def tiled(left: np.ndarray, right: np.ndarray, n_left: int, n_right: int) -> tuple[np.ndarray, ...]:
    """Ranks and counts of the pairs in tiles that are worth a dense table, and which pairs lie elsewhere."""
    found = [(np.zeros(0, np.int64),) * 3]
    known = (left < n_left) & (right < n_right)
    width = (n_right >> TILE) + 1
    tile = np.where(known, (left >> TILE) * width + (right >> TILE), -1)
    used, filled = np.unique(tile, return_counts=True)
    dense = used[(filled >= 1 << 2 * TILE - 2) & (used >= 0)]
    for t in dense.tolist():
        here = tile == t
        low = (1 << TILE) - 1
        counts = np.bincount((left[here] & low) << TILE | right[here] & low)
        at = np.flatnonzero(counts)
        found.append(((t // width << TILE) + (at >> TILE), (t % width << TILE) + (at & low), counts[at]))
    return *map(np.concatenate, zip(*found)), ~np.isin(tile, dense)


def _rows(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _sources(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its hash ``code`` and the number ``n`` of its occurrences."""
    def counted(batches):
        for batch in frames.slices(batches):
            langs = batch.column("lang").to_pylist()
            for lang in dict.fromkeys(langs):
                texts = [t for t, own in zip(frames.texts(batch), langs) if own == lang]
                joined, start, end, code, _ = worded(texts, [lang] * len(texts))
                code, first, n = np.unique(code, return_index=True, return_counts=True)
                word = pa.array([joined[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), word.cast(pa.string()), pa.array(code), pa.array(n)],
                    ["lang", "word", "code", "n"])

    return _sources(docs).mapInArrow(counted, "lang string, word string, code long, n long").groupBy(
        "lang", "word", "code").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, keys: list[str], head: int) -> tuple[list[np.ndarray], bool]:
    """Key columns of the most frequent rows by falling count, ``head`` at most, and whether these are all."""
    sizes = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fitting = sizes.n[sizes["count"].cumsum() <= head]
    top = counts.where(F.col("n") >= int(fitting.min())) if len(fitting) else counts.limit(0)
    columns = [c.to_numpy() for c in top.select(*keys, "n").toArrow().columns]
    order = np.lexsort(columns)[::-1]
    return [c[order] for c in columns[:-1]], len(fitting) == len(sizes)


def phrase_counts(docs: DataFrame, words: Ranks, pairs: Ranks | None = None) -> DataFrame:
    """Hashes ``w1``, ``w2`` of neighbouring words and their count ``n``; with ``pairs``, also the next word ``w3``.

    ``pairs`` ranks the frequent ones of the former; each unit there holds the ranks of both words.
    """
    names = ["w1", "w2", "w3"] if pairs else ["w1", "w2"]
    n_words = len(words.units)

    def phrases(code: np.ndarray, follows: np.ndarray) -> list[np.ndarray]:
        """Ranks of the first unit and the last word of each phrase, and the hashes of its words."""
        rank = words(code)
        first = np.flatnonzero(follows[:-1] & (rank[:-1] != RARE) & (rank[1:] != RARE))
        left, right = rank[first], rank[first + 1]
        if not pairs:
            return [left, right, code[first], code[first + 1]]
        ranked = (left < n_words) & (right < n_words)
        pair = np.full(len(code) + 1, RARE)
        pair[first] = np.where(ranked, pairs(left << 32 | right), len(pairs.units))
        first = first[(pair[first] != RARE) & (pair[first + 1] != RARE)]
        return [pair[first], rank[first + 2], code[first], code[first + 1], code[first + 2]]

    def summed(chunks: list[list[np.ndarray]]):
        left, right, *codes = map(np.concatenate, zip(*chunks))
        a, b, n, elsewhere = tiled(left, right, len(pairs.units) if pairs else n_words, n_words)
        ranks = [pairs.units[a] >> 32, pairs.units[a] & 0xFFFFFFFF, b] if pairs else [a, b]
        yield _rows([*(words.units[r] for r in ranks), n], [*names, "n"])
        rows, n = coordinates([c[elsewhere] for c in codes])
        yield _rows([*rows, n], [*names, "n"])

    def counted(batches):
        chunks, size = [], 0
        for batch in frames.slices(batches):
            _, _, _, code, follows = worded(frames.texts(batch), batch.column("lang").to_pylist())
            if len(code):
                chunks.append(phrases(code, follows))
                size += len(code)
            if size > CHUNK_WORDS:
                yield from summed(chunks)
                chunks, size = [], 0
        if chunks:
            yield from summed(chunks)

    return _sources(docs).mapInArrow(counted, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(*names).agg(
        F.sum("n").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = PHRASES, inside: int = INSIDE_SHARE,
                 head: int = HEAD) -> DataFrame:
    """The ``top`` phrases of each language by score.

    A phrase with count ``a`` is cut into two parts with counts ``l`` and ``r`` where that gives the lowest score
    a * a / (l * r), in millionths. One that mostly occurs inside a longer phrase is left out.
    """
    words = frames.stored(word_counts(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= min_count)
    (codes,), complete = _most_frequent(frequent, ["code"], head)
    word_ranks = Ranks(codes, complete)
    pairs = frames.stored(phrase_counts(docs, word_ranks).where(F.col("n") >= min_count), "pairs")
    (left, right), complete = _most_frequent(pairs, ["w1", "w2"], head)
    left, right = word_ranks(left), word_ranks(right)
    ranked = (left < len(codes)) & (right < len(codes))
    pair_ranks = Ranks((left << 32 | right)[ranked], complete)
    triples = phrase_counts(docs, word_ranks, pair_ranks).where(F.col("n") >= min_count)

    word = lambda i: frequent.select(F.col("code").alias(f"w{i}"), "lang" if i == 1 else F.col("word").alias("last"),
                                     *([F.col("word").alias("first")] if i == 1 else []), F.col("n").alias(f"n{i}"))
    two = frames.stored(pairs.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "w1", "w2", "n", "n1", "n2"), "two_words")
    behind = two.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23"),
                        F.col("n2").alias("n3"), F.substring_index("phrase", " ", -1).alias("last"))
    ahead = two.select("w1", "w2", "lang", "phrase", "n1", F.col("n").alias("n12"))
    three = frames.stored(triples.join(ahead, ["w1", "w2"]).join(behind, ["w2", "w3"]).select(
        "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "w1", "w2", "w3", "n", "n1", "n23", "n12", "n3"),
        "three_words")
    longer = three.select("w1", "w2", "n").unionByName(
        three.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n")).groupBy("w1", "w2").agg(
        F.max("n").alias("longest"))
    alone = two.join(longer, ["w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longest") < inside * F.col("n"), F.lit(True)))

    scored = alone.select("lang", "phrase", "n", score(1, "n", "n1", "n2").alias("cut")).unionByName(
        three.select("lang", "phrase", "n", F.least(score(1, "n", "n1", "n23"), score(2, "n", "n12", "n3")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    first = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return first.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")


def score(k: int, a: str, left: str, right: str) -> Column:
    """Score of a cut after ``k`` words with the counts of both parts; whole numbers, exact for counts to 10 ** 16."""
    exact = f"1000000 * cast({a} AS decimal(16,0)) * cast({a} AS decimal(16,0))"
    parts = f"(cast({left} AS decimal(16,0)) * cast({right} AS decimal(16,0)))"
    return F.struct(F.expr(f"{exact} div {parts}").alias("score"), F.lit(k).alias("k"),
                    F.col(left).alias("l"), F.col(right).alias("r"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(frames.read_table(spark, data_dir, "documents"))
