"""Toxicity scores from a learned lexicon that also catches misspelled terms.

A lexicon of terms and stems is mined from labelled documents. Its trie is intersected with
Levenshtein automata (one edit) and compiled into one transition table, which all words of a
slice of text walk through together. Each hit is weighted by its context window: a term inside
quotation marks or next to words of reporting counts less than one used as abuse. A logistic
model over the weighted hits gives the score.

Null and empty texts have no hits and get the model's base score. Repeated rows are scored alike.
Without any toxic label the lexicon is empty and all documents share one score.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames

SAMPLE_PER_CLASS = 4000     # labelled texts of each class that the model is fitted on, at most
MIN_TOXIC_DOCS = 6
MIN_RATIO = 20.0            # times a term must be likelier in toxic than in clean documents
STEM_LENGTHS = range(4, 9)
FUZZY_LENGTH = 5            # shorter terms have to match exactly
TOXIC_SCORE = 0.7
CONTEXT = 60                # characters looked at on either side of a hit
SCAN_BYTES = 1 << 20        # text whose words walk through the automaton together
QUOTED_WEIGHT = 0.25

WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile("[\"“”„«»]")
REPORTING = re.compile(r"\b(?:said|says|quote|quoted|wrote|the (?:word|term)|dit|mot|sagte|wort|dijo|palabra)\b")


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or a stem that any ending may follow."""

    text: str
    stem: bool = False
    fuzzy: bool = True


@dataclass
class Automaton:
    """One table for the lexicon trie intersected with Levenshtein automata of one edit.

    ``letters`` maps a code point to its symbol (0: not part of a word), ``step`` a state and a
    symbol to the next state (0: dead), ``term`` and ``edits`` tell what a word ending there is.
    """

    letters: np.ndarray
    step: np.ndarray
    term: np.ndarray
    edits: np.ndarray = field(repr=False)

    @classmethod
    def build(cls, terms: list[Term]) -> Automaton:
        alphabet = sorted({c for t in terms for c in t.text})
        letters = np.fromiter((chr(i).isalnum() for i in range(sys.maxunicode + 1)), np.int16, sys.maxunicode + 1)
        for i, c in enumerate(alphabet):
            letters[ord(c)] = i + 2
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        fuzzy: set[int] = {0}
        for k, t in enumerate(terms):
            node = 0
            for c in t.text:
                if c not in children[node]:
                    children.append({})
                    children[node][c] = len(children) - 1
                node = children[node][c]
                if t.fuzzy:
                    fuzzy.add(node)
            ends[node] = k

        def close(items: set, found: tuple | None) -> tuple:
            """Skip one term letter where an edit is left; stems are final as soon as they are read."""
            items = items | {(n, 1) for node, e in items if e == 0 for n in children[node].values() if n in fuzzy}
            for node, e in sorted(items, key=lambda x: x[1]):
                k = ends.get(node)
                if k is not None and terms[k].stem and (e == 0 or terms[k].fuzzy) and (not found or e < found[1]):
                    found = (k, e)
            return (frozenset() if found and found[1] == 0 else frozenset(items)), found

        start = close({(0, 0)}, None)
        states, queue, rows = {(frozenset(), None): 0, start: 1}, [start], {}
        while queue:
            state = queue.pop()
            items, found = state
            row = []
            for c in [None, *alphabet]:
                after = set()
                for node, e in items:
                    if c in children[node]:
                        after.add((children[node][c], e))
                    if e == 0:
                        after.update((n, 1) for n in children[node].values() if n in fuzzy)
                        after.add((node, 1))
                after = {(node, e) for node, e in after if (node, 0) not in after or e == 0}
                nxt = close(after, found)
                if nxt not in states:
                    states[nxt] = len(states)
                    queue.append(nxt)
                row.append(states[nxt])
            rows[states[state]] = row
        step = np.zeros((len(states), len(alphabet) + 2), np.int32)
        term, edits = np.full(len(states), -1, np.int32), np.zeros(len(states), np.int32)
        for s, row in rows.items():
            step[s, 1:] = row
        for (items, found), s in states.items():
            whole = [(e, ends[n]) for n, e in items if n in ends and (e == 0 or terms[ends[n]].fuzzy)]
            best = min([*whole, *([(found[1], found[0])] if found else [])], default=None)
            if best:
                edits[s], term[s] = best
        return cls(letters, step, term, edits)

    def scan(self, lowered: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text number, offset, term, edits) of each word that is in the lexicon or one edit away."""
        code = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "replace"), np.uint32)
        symbol = self.letters[np.where(code < len(self.letters), code, 0)]
        word = symbol > 0
        first = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
        at, state, found = first.copy(), np.ones(len(first), np.int32), []
        while len(at):
            sym = symbol[at]
            over = sym == 0
            hit = over & (self.term[state] >= 0)
            found.append((first[hit], state[hit]))
            state = self.step[state, sym]
            live = ~over & (state > 0)
            first, at, state = first[live], at[live] + 1, state[live]
        start = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
        state = np.concatenate([x for _, x in found]) if found else np.zeros(0, np.int32)
        order = np.argsort(start)
        start, state = start[order], state[order]
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered], dtype=np.int64)])
        doc = np.searchsorted(begins, start, "right") - 1
        return doc, start - begins[doc], self.term[state], self.edits[state]


def context_weight(text: str, at: int) -> float:
    """How far a hit counts as abuse: 1, or less where its window shows a quotation or a report."""
    before, after = text[max(0, at - CONTEXT):at], text[at:at + CONTEXT]
    quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
    return QUOTED_WEIGHT if quoted or REPORTING.search(before) else 1.0


@dataclass
class Model:
    automaton: Automaton
    fuzzy_ok: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        lowered = [t.lower() for t in texts]
        hits = np.zeros((len(texts), 2))
        for doc, at, term, edits in zip(*self.automaton.scan(lowered)):
            if edits == 0 or self.fuzzy_ok[term]:
                hits[doc, min(edits, 1)] += context_weight(lowered[doc], at)
        return 1 / (1 + np.exp(-(features(hits) @ self.weights)))


def features(hits: np.ndarray) -> np.ndarray:
    """Base, exact hits and misspelled hits; amounts of evidence count by their logarithm."""
    return np.column_stack([np.ones(len(hits)), np.log1p(3 * hits)])


def stems(text: str) -> set[str]:
    """Stems of the words of a text; a full stop marks a whole word."""
    words = {w for w in set(WORD.findall(text.lower())) if not w.isdigit() and len(w) >= STEM_LENGTHS[0]}
    return {w + "." for w in words} | {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}


def count_stems(docs: DataFrame, wanted: set[str] | None = None) -> DataFrame:
    """How many documents hold each stem."""
    def count(batches):
        for batch in frames.slices(batches):
            found = Counter()
            for text in frames.texts(batch):
                found.update(stems(text) if wanted is None else stems(text) & wanted)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(list(found), pa.string()),
                                              "n": pa.array(list(found.values()), pa.int64())})

    return docs.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> list[Term]:
    """All terms far likelier in toxic documents. Of a word and its stems, the longest one that is still as frequent."""
    ratio = {s: (n + 0.5) / (n_toxic + 1) / ((clean.get(s, 0) + 0.5) / (n_clean + 1)) for s, n in toxic.items()}
    chosen: dict[str, str] = {}
    for s in sorted((s for s in toxic if ratio[s] >= MIN_RATIO), key=lambda s: (len(s), s)):
        root = next((r for n in STEM_LENGTHS if (r := s[:n]) in chosen and r != s), None)
        if root is None:
            chosen[s] = s
        elif s.startswith(chosen[root]) and toxic[s] >= 0.9 * toxic[chosen[root]]:
            chosen[root] = s
    best = sorted(set(chosen.values()), key=lambda s: (-toxic[s], s))
    return [Term(s.rstrip("."), not s.endswith("."), len(s.rstrip(".")) >= FUZZY_LENGTH) for s in best]


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Learn the lexicon and the weights from labelled rows (``doc_id``, ``toxic`` 0 or 1).

    Copies of a text count once, or the ordinary words of a text that is often copied would look
    toxic. At most ``per_class`` texts of each class are used, those with the smallest hash of their
    id. Rows without a label are left out; a text labelled twice counts as toxic if one label says so.
    """
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    docs = frames.doc_columns(docs).withColumn("text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    known = frames.stored(docs.select("doc_id", "text_id").join(labels, "doc_id").groupBy("text_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "labelled_texts")
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "text_id").limit(per_class) for y in (0, 1)]
    sample = (docs.join(F.broadcast(some[0].unionByName(some[1])), ["doc_id", "text_id"])
              .dropDuplicates(["text_id"]).persist())
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic = {r.stem: r.n for r in count_stems(sample.where("toxic = 1")).where(F.col("n") >= MIN_TOXIC_DOCS).collect()}
    clean = {r.stem: r.n for r in count_stems(sample.where("toxic = 0"), set(toxic)).collect()} if toxic else {}
    terms = choose_terms(toxic, clean, size.get(1, 0), size.get(0, 0))
    automaton = Automaton.build(terms)

    def hits(batches):
        for batch in frames.slices(batches, limit=SCAN_BYTES):
            lowered = [t.lower() for t in frames.texts(batch)]
            label, total = batch.column("toxic").to_pylist(), Counter()
            for doc, at, term, edits in zip(*automaton.scan(lowered)):
                total[doc, term, edits] += context_weight(lowered[doc], at)
            rows = [(i, label[i], -1, 0, 0.0) for i in range(len(lowered))]
            rows += [(int(d), label[d], int(t), int(e), w) for (d, t, e), w in total.items()]
            key = batch.column("text_id").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[r[0]] for r in rows], pa.int64()),
                 *(pa.array([r[i] for r in rows], pa.int32()) for i in (1, 2, 3)),
                 pa.array([r[4] for r in rows], pa.float64())], names=["text_id", "toxic", "term", "edits", "weight"])

    found = sample.mapInArrow(hits, "text_id long, toxic int, term int, edits int, weight double").toPandas()
    sample.unpersist()
    near = found[(found.edits == 1) & (found.term >= 0)]
    rate = [near[near.toxic == y].groupby("term").text_id.nunique().reindex(range(len(terms)), fill_value=0).to_numpy()
            / max(1, size.get(y, 0)) for y in (0, 1)]
    fuzzy_ok = (rate[0] == 0) | (rate[1] >= MIN_RATIO * rate[0])
    label = found.groupby("text_id").toxic.max()
    used = found[found.term >= 0]
    used = used[(used.edits == 0) | fuzzy_ok[used.term]]
    counts = (used.groupby(["text_id", "edits"]).weight.sum().unstack()
              .reindex(index=label.index, columns=[0, 1]).fillna(0).to_numpy(float))
    y = label.to_numpy()
    share = shares.get(1, 0) / max(1, sum(shares.values()))
    importance = np.where(y == 1, share / max(1, (y == 1).sum()), (1 - share) / max(1, (y == 0).sum())) * max(1, len(y))
    return Model(automaton, fuzzy_ok, fit_weights(features(counts), y, importance))


def fit_weights(x: np.ndarray, y: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held slightly towards moderate evidence for each hit."""
    prior = np.array([-3.0, 3.0, 2.0])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - y)) + (w - prior)
        w = w - np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + np.eye(3), slope)
    return w


def score(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, replacing one of that name."""
    schema = docs.drop(name).withColumn(name, F.lit(0.0)).schema

    def scored(batches):
        for batch in frames.slices(batches, limit=SCAN_BYTES):
            yield batch.append_column(name, pa.array(model.score(frames.texts(batch)), pa.float64()))

    return docs.drop(name).mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the other third is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = frames.doc_columns(frames.read_table(spark, data_dir, "documents"))
    model = fit(docs, frames.read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
