"""Hidden Markov language model of word sequences, trained over all documents.

The ``HEAD_WORDS`` most frequent words are symbols of their own; rarer ones share a symbol with words of
the same ending. Latent states emit symbols. They are trained by Baum-Welch: each iteration adds up the
expected counts of all partitions. A text's probability is that of its symbols, summed over all state
sequences by the scaled forward recursion, times that of each rare word among those of its symbol.

Counts of all words come from a distributed count. Texts are kept in chunks whose distinct words are
looked up once, so that far fewer rows than words are joined. Words that occur once a chunk or more on
average go to all tasks instead, so no word of the join has a row for every chunk.

Null and empty texts consist of the end of the text. Rows with a null id belong to the training part.
Repeated rows count as often as they occur. With no training text all words are unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames
from landframe.llm.words import hashes_at, word_places

STATES = 8
ITERATIONS = 6
HEAD_WORDS = 4096
ENDINGS = 1024
SEGMENT = 256           # words that training looks at together, with what the rest of the text says about their states
TOGETHER = 1024         # segments trained on at once
CHUNK_WORDS = 1_000_000 # also bounds the number of words that go to all tasks
END = np.uint64(1)      # stands for the end of a text among the word hashes

CHUNK_SCHEMA = ("doc_ids array<long>, held_out array<boolean>, lengths array<long>, words binary, endings binary, "
                "training binary, codes binary")


def planes(numbers: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then the next ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def ending(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Class of each word by its last three bytes."""
    out = np.zeros(len(start), np.int64)
    for k in (1, 2, 3):
        out = out * 257 + np.where(end - k >= start, data[end - k].astype(np.int64) + 1, 0)
    return (out * 2_654_435_761 >> 12) % ENDINGS


def chunks(docs: DataFrame) -> DataFrame:
    """Texts as codes into the distinct words of their chunk, with each word's count in training texts."""
    def cut(batches):
        held, size = [], 0

        def chunk():
            words, counts = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
            known, first, codes, often = np.unique(words, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")
            known, first, codes = known[order], first[order], np.argsort(order)[codes]
            test = np.concatenate([h[1] for h in held])
            training = np.bincount(codes[np.repeat(~test, counts)], minlength=len(known)).astype(np.int32)
            columns = [pa.array([[i for h in held for i in h[0]]], pa.list_(pa.int64())),
                       pa.array([test.tolist()], pa.list_(pa.bool_())), pa.array([counts.tolist()], pa.list_(pa.int64())),
                       *(pa.array([x.tobytes()], pa.binary()) for x in (
                           known, np.concatenate([h[4] for h in held])[first].astype(np.int16), training))]
            columns.append(pa.array([planes(codes.astype(np.uint32))], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in CHUNK_SCHEMA.split(", ")])

        for batch in frames.slices(batches):
            data, start, end, counts = word_places([t.encode("utf-8", "replace").lower() for t in frames.texts(batch)])
            ends = np.cumsum(counts)
            words = np.insert(hashes_at(data, start, end), ends, END)
            held.append((batch.column("doc_id").to_pylist(), np.array(batch.column("held_out").to_pylist(), bool),
                         words, counts + 1, np.insert(ending(data, start, end), ends, 0)))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield chunk()
                held, size = [], 0
        if held:
            yield chunk()

    return docs.select("doc_id", "text", "held_out").mapInArrow(cut, CHUNK_SCHEMA)


def look_up(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word among the sorted known ones, and whether it is one of them."""
    at = np.searchsorted(known, words)
    return at, np.append(known, np.uint64(0))[at] == words


@dataclass
class Symbols:
    """Symbols of words: head words by hash, then one for each ending, then padding."""

    head: np.ndarray
    rare_tokens: np.ndarray
    rare_words: np.ndarray

    @property
    def size(self) -> int:
        return len(self.head) + ENDINGS

    def of(self, words: np.ndarray, endings: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each word and the log10 probability of the word given its symbol."""
        at, own = look_up(self.head, words)
        share = (count + 0.5) / (self.rare_tokens + 0.5 * (self.rare_words + 1))[endings]
        return np.where(own, at, len(self.head) + endings), np.where(own, 0.0, np.log10(share))


@dataclass
class Model:
    """Start, transition and emission probabilities; padding is emitted by every state with probability 1."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, symbols: int) -> Model:
        start, step, emit = np.split(counts, [STATES, STATES + STATES ** 2])
        share = lambda x: (x + 0.1) / (x + 0.1).sum(-1, keepdims=True)
        emit = share(emit.reshape(STATES, symbols))
        return cls(share(start), share(step.reshape(STATES, STATES)), np.vstack([emit.T, np.ones(STATES)]))

    def expected(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts of starts, transitions and emissions over segments of texts."""
        size = len(self.emit) - 1
        starts = np.cumsum(lengths) - lengths
        pieces = -(-lengths // SEGMENT)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(starts, pieces) + number * SEGMENT
        length = np.minimum(SEGMENT, np.repeat(starts + lengths, pieces) - first)
        last = number + 1 == np.repeat(pieces, pieces)
        order = np.argsort(length, kind="stable")
        padded = np.append(symbols, size)
        enter, leave = self.borders(padded, first, length, number, last)
        begin, step, emit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((size + 1) * STATES)
        for a in range(0, len(order), TOGETHER):
            some = order[a:a + TOGETHER]
            place = np.arange(length[some].max())[:, None]
            sym = padded[np.where(place < length[some], first[some] + place, len(symbols))]
            seen = self.emit[sym]
            ahead, scale = np.empty_like(seen), np.empty(sym.shape)
            now = enter[some] * seen[0]
            for t in range(len(sym)):
                if t:
                    now = (now @ self.step) * seen[t]
                scale[t] = now.sum(1)
                now = now / scale[t][:, None]
                ahead[t] = now
            # Segments that the text goes on after are all full, so they end in the last row.
            back = leave[some] @ self.step.T
            scaled = 1 / (now * back).sum(1)[:, None]
            back *= scaled
            step += self.step * ((now * ~last[some][:, None]).T @ (leave[some] * scaled))
            real = sym < size
            for t in range(len(sym) - 1, 0, -1):
                after = seen[t] * back / scale[t][:, None]
                step += self.step * ((ahead[t - 1] * real[t][:, None]).T @ after)
                ahead[t] *= back
                back = after @ self.step.T
            ahead[0] *= back
            begin += ahead[0][number[some] == 0].sum(0)
            emit += np.bincount((sym[..., None] * STATES + np.arange(STATES)).ravel(), ahead.ravel(), len(emit))
        return np.concatenate([begin, step.ravel(), emit[:-STATES].reshape(size, STATES).T.ravel()])

    def borders(self, padded: np.ndarray, first: np.ndarray, length: np.ndarray, number: np.ndarray,
                last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities before each segment, given the text up to it, and likelihoods of the text after it.

        The likelihoods are by the state of the first word after the segment, up to a factor.
        """
        enter, leave = np.tile(self.start, (len(first), 1)), np.ones((len(first), STATES))
        through = np.empty((len(first), STATES, STATES))
        several = np.flatnonzero((number > 0) | ~last)
        several = several[np.argsort(length[several], kind="stable")]
        for a in range(0, len(several), TOGETHER):
            some = several[a:a + TOGETHER]
            path = np.tile(np.eye(STATES), (len(some), 1, 1))
            for t in range(length[some].max()):
                seen = self.emit[padded[np.where(t < length[some], first[some] + t, len(padded) - 1)]]
                path = ((path * seen[:, None]).reshape(-1, STATES) @ self.step).reshape(path.shape)
                if t % 16 == 15:
                    path /= path.sum((1, 2), keepdims=True)
            through[some] = path / path.sum((1, 2), keepdims=True)
        later = np.flatnonzero(number > 0)
        later = later[np.argsort(number[later], kind="stable")]
        groups = np.split(later, np.flatnonzero(np.diff(number[later])) + 1)
        for at in groups:
            state = np.einsum("ni,nij->nj", enter[at - 1], through[at - 1])
            enter[at] = state / state.sum(1, keepdims=True)
        for at in reversed(groups):
            state = np.einsum("nij,nj->ni", through[at], leave[at])
            leave[at - 1] = state / state.sum(1, keepdims=True)
        return enter, leave

    def log10(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each whole text."""
        order = np.argsort(-lengths, kind="stable")
        start, length = (np.cumsum(lengths) - lengths)[order], lengths[order]
        live = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
        total, now = np.zeros(len(lengths)), np.tile(self.start, (len(lengths), 1))
        for t, n in enumerate(live):
            now = (now[:n] @ self.step if t else now) * self.emit[symbols[start[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty(len(lengths))
        out[order] = total
        return out


def scored(docs: DataFrame) -> DataFrame:
    """Scores of rows of ``doc_id``, ``text`` and ``held_out``; learns from those not held out."""
    chunk = frames.stored(chunks(docs).withColumn("chunk", F.monotonically_increasing_id()), "chunks")

    def words(without: np.ndarray) -> DataFrame:
        """Distinct words of each chunk, without some."""
        def distinct(batches):
            for batch in batches:
                for row in range(batch.num_rows):
                    word, ends, count = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in (
                        ("words", np.uint64), ("endings", np.int16), ("training", np.int32)))
                    place = np.flatnonzero(~look_up(without, word)[1])
                    yield pa.RecordBatch.from_pydict({
                        "chunk": np.full(len(place), batch.column("chunk")[row].as_py()), "place": place.astype(np.int32),
                        "word": word[place].view(np.int64), "ending": ends[place].astype(np.int32),
                        "n": count[place].astype(np.int64)})

        return chunk.select("chunk", "words", "endings", "training").mapInArrow(
            distinct, "chunk long, place int, word long, ending int, n long")

    counts = frames.stored(words(np.zeros(0, np.uint64)).where("n > 0").groupBy("word", "ending").agg(
        F.sum("n").alias("n")), "word_counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where(F.col("n") * CHUNK_WORDS >= total).toArrow().to_pandas()
    often = often.sort_values(["n", "word"], ascending=[False, True])
    head = often.head(HEAD_WORDS)
    rare = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().set_index("ending")
    rare = rare.reindex(range(ENDINGS), fill_value=0).sub(
        head.groupby("ending").agg(n=("n", "sum"), words=("n", "size")).reindex(range(ENDINGS), fill_value=0))
    symbols = Symbols(np.sort(head.word.to_numpy(np.int64).view(np.uint64)), rare.n.to_numpy(), rare.words.to_numpy())
    frequent = often.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, frequency = frequent[order], often.n.to_numpy(np.int64)[order]

    # A chunk knows the counts of words that no other has; only the others are sent back.
    other = words(frequent).select("chunk", "place", "word", F.col("n").alias("own")).join(counts.select("word", "n"), "word")
    found = other.where(F.col("n") > F.col("own")).groupBy("chunk").agg(F.collect_list(F.struct("place", "n")).alias("found"))

    def coded(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row] for c in batch.schema.names}
                ends, codes = np.frombuffer(b["endings"].as_py(), np.int16), from_planes(b["codes"].as_py(), np.uint32)
                count = np.frombuffer(b["training"].as_py(), np.int32).astype(np.int64)
                word = np.frombuffer(b["words"].as_py(), np.uint64)
                if b["found"].is_valid:
                    place, n = (b["found"].values.field(k).to_numpy() for k in range(2))
                    count[place] = n
                at, known = look_up(frequent, word)
                count[known] = frequency[at[known]]
                symbol, share = symbols.of(word, ends, count)
                first = np.cumsum(b["lengths"].values.to_numpy()) - b["lengths"].values.to_numpy()
                base = np.log10((count + 0.5) / (total + 0.5 * (kinds + 1)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, 1) for c in ("doc_ids", "held_out", "lengths")),
                     *(pa.array([np.add.reduceat(x[codes], first)], pa.list_(pa.float64())) for x in (base, share)),
                     pa.array([np.add.reduceat((count > 0)[codes].astype(np.int64), first)], pa.list_(pa.int64())),
                     pa.array([planes(symbol[codes].astype(np.uint16))], pa.binary())],
                    ["doc_ids", "held_out", "lengths", "base", "share", "known", "symbols"])

    texts = frames.stored(
        chunk.join(found, "chunk", "left").mapInArrow(
            coded, "doc_ids array<long>, held_out array<boolean>, lengths array<long>, base array<double>, "
                   "share array<double>, known array<long>, symbols binary"), "coded")
    model = train(texts, symbols.size)

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row] for c in batch.schema.names}
                lengths = b["lengths"].values.to_numpy()
                found = model.log10(from_planes(b["symbols"].as_py(), np.uint16), lengths)
                yield frames.table(b["doc_ids"].values, held_out=b["held_out"].values, n_tokens=b["lengths"].values,
                                   n_known=b["known"].values, train_tokens=np.full(len(lengths), total, np.int64),
                                   base_score=b["base"].values, score=pa.array(found + b["share"].values.to_numpy()))

    return texts.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double")


def train(texts: DataFrame, symbols: int) -> Model:
    """Baum-Welch over the training texts of all chunks, from states that mostly stay and differ at random."""
    rng = np.random.default_rng(3)
    model = None
    for iteration in range(ITERATIONS + 1):
        def expected(batches, model=model):
            counts = np.zeros(STATES + STATES ** 2 + STATES * symbols)
            for batch in batches:
                for row in range(batch.num_rows):
                    sym = from_planes(batch.column("symbols")[row].as_py(), np.uint16)
                    lengths = batch.column("lengths")[row].values.to_numpy()
                    use = ~np.array(batch.column("held_out")[row].as_py(), bool)
                    sym, lengths = sym[np.repeat(use, lengths)].astype(np.int64), lengths[use]
                    if model is None:
                        counts[-symbols:] += np.bincount(sym, minlength=symbols)
                    elif len(lengths):
                        counts += model.expected(sym, lengths)
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"i": some.astype(np.int64), "n": counts[some]})

        found = texts.select("symbols", "lengths", "held_out").mapInArrow(expected, "i long, n double").groupBy("i").agg(
            F.sum("n").alias("n")).toPandas()
        counts = np.zeros(STATES + STATES ** 2 + STATES * symbols)
        counts[found.i.to_numpy()] = found.n.to_numpy()
        if model is None:
            emit = counts[-symbols:] * rng.uniform(0.2, 1.8, (STATES, symbols))
            counts = np.concatenate([np.ones(STATES), (np.eye(STATES) * 50 * STATES + 1).ravel(), emit.ravel()])
        model = Model.from_counts(counts, symbols)
    return model


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, with a fifth of them held out from training."""
    docs = frames.doc_columns(frames.read_table(spark, data_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return scored(docs.withColumn("held_out", held_out))
