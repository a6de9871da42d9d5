"""Spelling variants: words one letter away from a far more frequent word.

Every word is written with an end mark in all its rotations. Two words that differ in one place have a rotation in
which that place comes last, so they are neighbours once all rotations are sorted without their last letter. A word
that lacks the letter has a rotation equal to the rest. Rotations are partitioned by what they share; a group holds at
most one word per letter of the alphabet, whatever the number of texts. Groups are scanned once and only sums per word
leave them, not pairs.

Null and empty texts hold no words. Repeated rows count as often as they occur, ids are not looked at. Very long texts
are read whole. Ties go to the first word in code-point order. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm import frames

MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10          # times a word must be as frequent as its variant, more than 1
MARK = "\x01"
LETTERS = "A-Za-zÀ-ÿ"
KEPT_WORDS = 500_000


def lowered(text: str) -> str:
    """The text with A-Z in lower case, other letters as they are."""
    return text.encode("utf-8", "replace").lower().decode()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and its occurrences ``n``: runs of letters with at least ``min_letters``, A-Z lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def counted(batches):
        counts = Counter()
        for batch in frames.slices(batches):
            for text in frames.texts(batch):
                counts.update(word.findall(lowered(text)))
            if len(counts) > KEPT_WORDS:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> tuple[list[str], list[str], list[str]]:
    """Whole rotations of the marked word; those that end in a letter of it without that letter; the letters."""
    size, twice = len(word), word + MARK + word
    return ([twice[i:i + size + 1] for i in range(size + 1)], [twice[i + 1:i + size + 1] for i in range(size)],
            list(word))


def scanned(rest: str, letters: list[str | None], counts: list[int]) -> list[tuple[str, int, str, int]]:
    """Of the words in one group: each word, how many are near it, and the most frequent of these with its count.

    ``letters`` are those left out of the rotations; None stands for the word that lacks the letter.
    """
    after, before = rest.split(MARK)
    # A letter within a run of equal ones can be left out in several places; only the first one counts.
    members = sorted((-n, before + (c or "") + after, c is None, c is not None and c != before[-1:])
                     for c, n in zip(letters, counts))
    found = []
    for n, word, whole, first in members:
        near = [m for m in members if m[1] != word and (m[3] if whole else first or not m[2])]
        if near:
            found.append((word, len(near), near[0][1], -near[0][0]))
    return found


def starts(values: pa.ChunkedArray) -> np.ndarray:
    """Where runs of equal values begin."""
    values = values.combine_chunks()
    return np.flatnonzero(np.append(True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)))


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut only between groups; the last group of a batch waits for the next."""
    held = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_tables([*held, pa.Table.from_batches([batch])])
            last = int(starts(rows.column("rest"))[-1])
            if last:
                yield rows.slice(0, last)
            held = [rows.slice(last)]
    yield from held


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the most frequent of them (``near``, ``near_n``)."""
    def rotated(batches):
        for batch in batches:
            rows = zip(batch.column("word").to_pylist(), batch.column("n").to_pylist())
            while part := list(islice(rows, 5_000)):
                rest, letter, n = [], [], []
                for word, count in part:
                    whole, without, letters = rotations(word)
                    rest += whole + without
                    letter += [None] * len(whole) + letters
                    n += [count] * (2 * len(word) + 1)
                yield pa.RecordBatch.from_arrays([pa.array(rest, pa.string()), pa.array(letter, pa.string()),
                                                  pa.array(n, pa.int64())], ["rest", "letter", "n"])

    def scan(batches):
        for rows in whole_groups(batches):
            size = np.diff(starts(rows.column("rest")), append=rows.num_rows)
            shared = rows.filter(pa.array(np.repeat(size > 1, size)))
            rest, letter, n = (c.to_pylist() for c in shared.columns)
            found, a = [], 0
            for k in size[size > 1].tolist():
                found += scanned(rest[a], letter[a:a + k], n[a:a + k])
                a += k
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                 ["word", "n_near", "near", "near_n"])

    sorted_rotations = words.select("word", "n").mapInArrow(rotated, "rest string, letter string, n long").repartition(
        "rest").sortWithinPartitions("rest")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    return sorted_rotations.mapInArrow(scan, "word string, n_near long, near string, near_n long").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word``, ``n``, ``n_near``, and the ``form`` it varies with ``form_n`` and ``root``.

    The form is the most frequent near word if it occurs ``ratio`` times as often; the root is the last word reached
    by going from form to form, or the word itself.
    """
    near = frames.stored(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("near_n") >= ratio * F.col("n"), F.col(c)).alias(name)
          for c, name in (("near", "form"), ("near_n", "form_n"))]), "near_words")
    known = near.where("form IS NOT NULL")
    roots = known.select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the word before it, and every join doubles the steps taken.
    steps = math.log(max(known.agg(F.max("form_n")).first()[0] or 1, 1), ratio) + 1
    for _ in range(math.ceil(math.log2(steps)) ):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = frames.stored(roots.join(after, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Variants among the words of all texts that occur at least ``min_count`` times."""
    words = word_counts(docs, min_letters).where(F.col("n") >= min_count)
    return variants(frames.stored(words, "letter_words"), ratio)
