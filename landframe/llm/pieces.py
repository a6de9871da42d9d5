"""SentencePiece encoding by a Viterbi search that runs over many words at once, and decoding.

A word is a run of spaces and what follows it up to the next space; no piece goes over its end.
Words of one length advance together: at each position the hashes of all substrings that end there
are looked up among the sorted hashes of the pieces, and the best sum of piece scores and its
backpointer are kept. Characters without a piece are spelled in byte pieces.

Null and empty texts have no pieces. Decoding gives back every text; only the character that stands
for a space in pieces (U+2581) becomes a space.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames
from landframe.llm.words import WordIds

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)    # odd, so that powers keep all 64 bits in play
UNKNOWN_PENALTY = 10.0
CELLS = 1 << 20     # substrings looked up at once


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of each row's first characters, for every number of them."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * BASE + codes[:, j] + np.uint64(1)
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


@dataclass
class PieceTable:
    """Pieces of a model: sorted hashes with ids and scores, byte pieces, and the bytes each id stands for."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    unknown: float
    byte_ids: np.ndarray
    surface: list[bytes]
    longest: int

    @classmethod
    def load(cls, definition: bytes) -> PieceTable:
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        keys = np.array([_prefix_hashes(_codes([names[i]]))[0, -1] for i in plain], np.uint64)
        if any("\n" in names[i] for i in plain):
            raise ValueError("models with line ends in their pieces are not supported")
        order = np.argsort(keys)
        scores = np.array([model.get_score(i) for i in plain])
        byte_ids = np.array([i for i in every if model.is_byte(i)], "<i4")
        surface = [n.replace(SPACE, " ").encode() for n in names]
        for b, i in enumerate(byte_ids):
            surface[i] = bytes([b])
        for i in every:
            if model.is_control(i):
                surface[i] = b""
        return cls(keys[order], np.array(plain, "<i4")[order], scores[order], scores.min() - UNKNOWN_PENALTY,
                   byte_ids, surface, max(len(names[i]) for i in plain))

    def encode(self, words: list[str]) -> list[bytes]:
        """Best-scoring pieces of each word, as 32-bit ids."""
        out: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for k, w in enumerate(words):
            by_length.setdefault(len(w), []).append(k)
        for length, members in by_length.items():
            rows = max(1, CELLS // self.longest // max(1, length))
            for a in range(0, len(members) if length else 0, rows):
                some = members[a:a + rows]
                for k, ids in zip(some, self._viterbi([words[k] for k in some])):
                    out[k] = ids
        return out

    def _viterbi(self, words: list[str]) -> list[bytes]:
        codes = _codes(words)
        n, length = codes.shape
        hashes = _prefix_hashes(codes)
        power = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, BASE)], dtype=np.uint64)
        best = np.zeros((n, length + 1))
        back, piece = np.zeros((n, length + 1), np.int32), np.zeros((n, length + 1), np.int32)
        every = np.arange(n)
        for j in range(1, length + 1):
            i = max(0, j - self.longest)
            part = hashes[:, j:j + 1] - hashes[:, i:j] * power[j - i:0:-1]
            at = np.minimum(np.searchsorted(self.keys, part), len(self.keys) - 1)
            score = np.where(self.keys[at] == part, self.scores[at], -np.inf)
            missing = score[:, -1] == -np.inf
            score[missing, -1] = self.unknown
            total = best[:, i:j] + score
            choice = total.argmax(axis=1)
            best[:, j] = total[every, choice]
            back[:, j] = i + choice
            piece[:, j] = np.where(missing & (choice == j - i - 1), -1, self.ids[at[every, choice]])
        return self._trace(words, back, piece)

    def _trace(self, words: list[str], back: np.ndarray, piece: np.ndarray) -> list[bytes]:
        """Follow all backpointers together; then write out the byte pieces of unknown characters."""
        n, length = len(words), back.shape[1] - 1
        at, every = np.full(n, length), np.arange(n)
        chain, count = np.zeros((n, length), "<i4"), np.zeros(n, np.int64)
        place = np.full(n, length)
        while at.any():
            live = every[at > 0]
            place[live] -= 1
            chain[live, place[live]] = piece[live, at[live]]
            count[live] += 1
            at[live] = back[live, at[live]]
        out = [chain[k, place[k]:].tobytes() for k in range(n)]
        for k in np.flatnonzero((chain == -1).any(axis=1)):
            ids, spelled, end = chain[k, place[k]:], [], 0
            for i in ids:
                if i < 0:
                    spelled += self.byte_ids[list(words[k][end].encode())].tolist()
                    end += 1
                else:
                    spelled.append(i)
                    end += len(self.surface[i].decode())
            out[k] = np.array(spelled, "<i4").tobytes()
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def split_words(text: str) -> list[str]:
    """Words of a text, each with the spaces before it; the text starts with one more space."""
    if not text:
        return []
    words = text.replace(SPACE, " ").split(" ")
    if "" not in words:
        return words
    out, spaces = [], ""
    for w in words:
        if w:
            out.append(spaces + w)
            spaces = ""
        else:
            spaces += SPACE
    return out + [spaces[1:]] if spaces else out


def word_parts(word: str) -> list[str]:
    """Words cut at line ends, which pieces do not hold."""
    if "\n" not in word:
        return [word]
    first, *rest = re.split("(\n)", word)
    return [p for p in (first, *(" " + p for p in rest)) if p != " "]


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> tuple[PieceTable, WordIds]:
    """One piece table a Python process, so that words are remembered from one task to the next."""
    pieces = PieceTable.load(definition)
    return pieces, WordIds(lambda keys: pieces.encode([k[1:] if k[:1] == " " else SPACE + k for k in keys]), word_parts)


def encoded(docs: DataFrame, model_file: str, ids_column: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in an array column and whether decoding them gives the text back."""
    with open(model_file, "rb") as f:
        definition = f.read()
    rest = docs.drop(ids_column, "restored")
    schema = rest.withColumn(ids_column, F.array(F.lit(0))).withColumn("restored", F.lit(True)).schema

    def encode(batches):
        pieces, words = encoder(definition)
        for batch in frames.slices(batches):
            texts = frames.texts(batch)
            found = words(pa.array([split_words(t) for t in texts], pa.list_(pa.string())))
            ids = np.frombuffer(b"".join(found.to_pylist()), "<i4")
            ends = np.cumsum([0, *(pc.binary_length(found).to_numpy() // 4)])
            restored = [pieces.decode(ids[a:b]) == t.replace(SPACE, " ") for a, b, t in zip(ends, ends[1:], texts)]
            yield (batch.append_column(ids_column, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
                   .append_column("restored", pa.array(restored, pa.bool_())))

    return rest.mapInArrow(encode, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    docs = frames.doc_columns(frames.read_table(spark, data_dir, "documents"))
    return encoded(docs, model_file or default_model()).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")
