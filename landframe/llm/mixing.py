"""Mix sources to target weights by fair scheduling of blocks.

Each source's text is cut into blocks of equal size. By its target weight, a source's k-th block gets
a release time and a deadline, and the released block with the earliest deadline goes next. At any
point of the mix each source is then less than one block away from its share. Times follow from the
exact weights, so no error adds up however long the mix is. Whole-number weights make the schedule repeat
after as many slots as they sum to, so only one such period is worked out, however much text there is.
Of it, the state after each stretch is kept; the slots within a stretch are worked out again where needed.
When a source runs out, a new phase begins in which the others keep their weights relative to each
other: every document is placed exactly once, however the weights and the amounts of text differ.

Null texts count as empty. A null source is a source of its own. Repeated rows are placed once each.
A very long text is placed whole, in the block it starts in; an empty table gives an empty mix.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landframe.llm import frames

BLOCK_CHARS = 65_536
STRETCH = 1024          # slots between two kept states of the schedule
FLATTEN = 0.5           # default target weights: amount of text to this power,
SHARES = 1 << 16        # as whole numbers that sum to about this many
MOST = 1 << 62          # above any number of blocks
BUCKET_ROWS = 20_000    # rows whose running sizes are added up in one task


def whole_weights(weights: dict) -> dict:
    """The least whole numbers in exactly the proportions of the weights, as their decimals state them."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * unit) for s, w in exact.items()}
    common = math.gcd(*whole.values())
    return {s: w // common for s, w in whole.items()}


def flattened(chars: dict) -> dict:
    """Target weights that lift small sources; the least is 1."""
    lifted = {s: n ** FLATTEN for s, n in chars.items()}
    return {s: max(1, round(SHARES * n / sum(lifted.values()))) for s, n in lifted.items()}


def turns(weights: list[int], used: list[int], slot: int = 0) -> Iterator[int]:
    """Number of the source that gets each slot from ``slot`` on, by earliest deadline among the released blocks.

    ``used`` counts the blocks that each source has placed before, and is kept up to date.
    """
    total = sum(weights)
    waiting, ready = [(k * total // w, i) for i, (k, w) in enumerate(zip(used, weights))], []
    heapq.heapify(waiting)
    while True:
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(used[i] + 1) * total // weights[i]), i))
        _, i = heapq.heappop(ready)
        yield i
        used[i] += 1
        slot += 1
        heapq.heappush(waiting, (used[i] * total // weights[i], i))


@dataclass(eq=False)
class Phase:
    """From slot ``start`` on, sources take turns by ``weights``, each from its block ``first`` up to ``last``.

    Turns repeat after ``period`` slots. Row n of ``marks`` counts the blocks of each source in the first n
    stretches of a period, the last row those of the period, or of the phase if that is shorter.
    """

    start: int
    weights: dict
    first: dict
    marks: np.ndarray
    last: dict = field(default_factory=dict)

    @property
    def period(self) -> int:
        return sum(self.weights.values())

    def used(self, slots: int) -> list[int]:
        """Blocks that each source has placed after so many slots."""
        periods, rest = divmod(slots, self.period)
        n, some = divmod(rest, STRETCH)
        within = self.marks[n] + np.bincount(stretch_turns(self, n)[:some], minlength=len(self.weights))
        return [periods * w + int(k) for w, k in zip(self.weights.values(), within)]


@lru_cache(maxsize=1024)
def stretch_turns(phase: Phase, n: int) -> np.ndarray:
    """Number of the source in each slot of a stretch."""
    again = turns(list(phase.weights.values()), phase.marks[n].tolist(), n * STRETCH)
    return np.fromiter(islice(again, STRETCH), np.int32, STRETCH)


def schedule(weights: dict, blocks: dict) -> list[Phase]:
    """Phases that place all ``blocks`` of each source; each phase ends when a source runs out.

    Sources of weight 0 come after all others.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    start, phases = 0, []
    while left:
        some = whole_weights({s: weights[s] for s in left if weights[s] > 0} or dict.fromkeys(left, 1))
        period, used, marks, ends = sum(some.values()), [0] * len(some), [], []
        # The turn at which a source has no block left: full periods before it, and its turn within the period.
        out = [divmod(left[s], w) for s, w in some.items()]
        for slot, i in enumerate(turns(list(some.values()), used)):
            if slot % STRETCH == 0:
                marks.append(used.copy())
            if slot == period:
                break
            if used[i] == out[i][1]:
                ends.append(out[i][0] * period + slot)
                if out[i][0] == 0:
                    break
        phase = Phase(start, some, {s: blocks[s] - left[s] for s in some}, np.array([*marks, used], np.int64))
        placed_now = dict(zip(some, phase.used(min(ends))))
        phase.last = {s: phase.first[s] + n for s, n in placed_now.items()}
        phases.append(phase)
        left |= {s: left[s] - n for s, n in placed_now.items()}
        left = {s: n for s, n in left.items() if n > 0}
        start += min(ends)
    return phases


def slot_of(source, block: np.ndarray, phases: list[Phase]) -> np.ndarray:
    """Slots of blocks of one source."""
    slot = np.zeros(len(block), np.int64)
    for p in phases:
        if source in p.weights:
            i = list(p.weights).index(source)
            inside = np.flatnonzero((p.first[source] <= block) & (block < p.last[source]))
            periods, k = np.divmod(block[inside] - p.first[source], min(p.weights[source], MOST))
            marks = p.marks[:, i]
            stretch = np.searchsorted(marks, k, "right") - 1
            for n in np.unique(stretch).tolist():
                here = stretch == n
                turn = n * STRETCH + np.flatnonzero(stretch_turns(p, n) == i)[k[here] - marks[n]]
                slot[inside[here]] = p.start + periods[here] * min(p.period, MOST) + turn
    return slot


def placed(docs: DataFrame, size: Column, rows: int) -> DataFrame:
    """``docs`` with ``_block``: the block of its source that the running size puts a row in.

    Rows are ordered by a hash of their id. Sizes are added up within buckets of hashes, and the
    few sums of the buckets give each bucket its start, so a source of any size spreads over tasks.
    """
    buckets = max(1, -(-rows // BUCKET_ROWS))
    order = F.xxhash64("doc_id", "text")
    known = docs.withColumn("_order", order).withColumn("_size", size).withColumn(
        "_bucket", F.floor((order / F.lit(2.0 ** 64) + 0.5) * buckets).cast("int"))
    sums = known.groupBy("source", "_bucket").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("_source"), F.col("_bucket").alias("_b"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offset = F.col("_start") + F.sum("_size").over(within) - F.col("_size")
    return (known.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
            .withColumn("_block", F.floor(offset / BLOCK_CHARS).cast("long"))
            .drop("_source", "_b", "_start", "_size", "_bucket"))


def mixed(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``block`` and ``slot`` of every row, and its ``place`` within the slot.

    ``weights`` names the target share of each source; without it, shares follow the amount of text
    to the power ``FLATTEN``, which lifts small sources. A source that it leaves out gets the least
    weight given.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text"),
                       (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    rows = frames.stored(rows, "mix")
    amounts = {r.source: (r.chars, r.n) for r in
               rows.groupBy("source").agg(F.sum("size").alias("chars"), F.count("*").alias("n")).collect()}
    if weights is None:
        weights = flattened({s: chars for s, (chars, _) in amounts.items()})
    least = min(weights.values(), default=1.0)
    blocks = {s: -(-chars // BLOCK_CHARS) for s, (chars, _) in amounts.items()}
    phases = schedule({s: weights.get(s, least) for s in amounts}, blocks)

    def slots(batches):
        for pdf in batches:
            pdf["slot"] = np.int64(0)
            for source, at in pdf.groupby("source", dropna=False).indices.items():
                name = None if pd.isna(source) else source
                pdf.iloc[at, pdf.columns.get_loc("slot")] = slot_of(name, pdf.block.to_numpy()[at], phases)
            yield pdf

    return placed(rows, F.col("size"), sum(n for _, n in amounts.values())).select(
        "doc_id", "source", F.col("_block").alias("block"), F.col("_order").alias("place")).mapInPandas(
        slots, "doc_id long, source string, block long, place long, slot long")


def mix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of every document in a training mix with evened-out source shares."""
    return mixed(frames.read_table(spark, data_dir, "documents"))


def with_mix_place(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """All rows of ``docs`` with ``mix_slot`` and ``mix_place``, by which they sort into the order of the mix."""
    id_, at = frames.unused(docs, "mixed_id", "mixed_at")
    order = mixed(docs, weights).groupBy(F.col("doc_id").alias(id_), F.col("place").alias(at)).agg(
        F.min("slot").alias("mix_slot"))
    rest = docs.drop("mix_slot", "mix_place")
    keyed = rest.withColumn("mix_place", F.xxhash64("doc_id", F.xxhash64("text")))
    joined = keyed.join(order, (F.col("mix_place") == F.col(at)) & F.col("doc_id").eqNullSafe(F.col(id_)))
    return joined.select(*rest.columns, "mix_slot", "mix_place")


def in_mix_order(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """All rows of ``docs``, sorted over its partitions by their place in the mix."""
    return with_mix_place(docs, weights).orderBy("mix_slot", "mix_place").select(*docs.columns)
