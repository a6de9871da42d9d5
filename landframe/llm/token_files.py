"""Token ids of a corpus as compact binary blocks, in order of document id.

A block holds the ids of consecutive documents. Its ids are ranked by frequency, so that common
ones take one byte, and each rank is written in one to four bytes. The lengths, two bits each, lie
apart in control bytes, which lets numpy decode a block by table lookup. Blocks are rows of a
Parquet table, so they can be written to and read from any storage that Spark reaches:

``bucket``       range of document ids; buckets follow each other
``offset``       ids in the bucket before this block
``doc_ids``      documents of the block, ascending
``lengths``      ids of each document
``ids_by_rank``  token ids by falling frequency (32-bit little-endian)
``control``      two bits an id: bytes of its rank, less one; four ids a byte, lowest bits first
``data``         bytes of the ranks, lowest first

Null and empty texts hold only the end id. Rows with a null document id come first. Repeated rows
are written as often as they occur.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landframe.llm import frames
from landframe.llm.words import WordIds
from landframe.session import work_dir

END_ID = 0
SPACE = "Ġ"     # a space in the tokens of byte-level vocabularies
BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = ("bucket int, offset long, doc_ids array<long>, lengths array<long>, "
                "ids_by_rank binary, control binary, data binary")

# Number of data bytes of each of the four ids of a control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

# Byte-level tokenizers split before a single space. Only a run of white space goes over such a place.
RUN = re.compile(r"\s (?:\s|\Z)")


# Words are cut further at line ends and before a final comma or full stop.
CUT = re.compile(r"(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)|(?<=[^\W_])(?=[,.](?:\n\S|\Z))")


def word_parts(word: str) -> list[str]:
    if "\n" not in word:
        cut = word[-1:] in (",", ".") and word[-2:-1].isalnum()
        return [word[:-1], " " + word[-1]] if cut else [word]
    first, *rest = CUT.split(word)
    return [first, *(" " + p for p in rest)]


class Encoder:
    """Whole texts to ids (as 32-bit bytes), equal to the tokenizer's own for byte-level vocabularies."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE)
                               for i in range(self.tokenizer.get_vocab_size())])
        self.words = WordIds(self.encode_words, word_parts)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space before them, or alone if they start with one.

        Words of letters are encoded many at a time; each begins at the only token that opens with a space.
        """
        found: dict[str, bytes] = {}
        plain = [w for w in words if w.isalpha()]
        groups = [plain[i:i + 256] for i in range(0, len(plain), 256)]
        for group, ids in zip(groups, self.encode([" " + " ".join(g) for g in groups])):
            first = (np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * 4).tolist()
            found.update(zip(group, (ids[a:b] for a, b in zip(first, [*first[1:], len(ids)]))))
        other = [w for w in words if w not in found]
        found.update(zip(other, self.encode([w[1:] if w[:1] == " " else " " + w for w in other])))
        return [found[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = [i for i, t in enumerate(texts) if RUN.search(t)]
        split = list(texts)
        for i in whole:
            split[i] = ""
        words = pc.split_pattern(pa.array(split, pa.string()), " ")
        # A space marks the first word of each text, the only one without a space before it.
        flat, first = words.flatten(), words.offsets.to_numpy()[:-1]
        marked = pc.binary_join_element_wise(" ", flat.take(pa.array(first)), "")
        is_first = np.zeros(len(flat), bool)
        is_first[first] = True
        out = self.words(pa.ListArray.from_arrays(words.offsets, pc.replace_with_mask(flat, is_first, marked))).to_pylist()
        for i, ids in zip(whole, self.encode([texts[i] for i in whole])):
            out[i] = ids
        return out


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder a Python process, so that it remembers words from one task to the next."""
    return Encoder(definition)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids to (ids by rank, control bytes, data bytes)."""
    count = np.bincount(ids)
    by_rank = np.argsort(-count, kind="stable")[:np.count_nonzero(count)].astype("<u4")
    rank_of = np.zeros(len(count), "<u4")
    rank_of[by_rank] = np.arange(len(by_rank), dtype="<u4")
    rank = rank_of[ids]
    size = 1 + (rank >= 1 << 8).astype(np.uint8) + (rank >= 1 << 16) + (rank >= 1 << 24)
    code = np.pad(size - 1, (0, -len(size) % 4)).reshape(-1, 4)
    control = code[:, 0] | code[:, 1] << 2 | code[:, 2] << 4 | code[:, 3] << 6
    data = rank.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return by_rank, control.astype(np.uint8), data


def unpack(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    size = LENGTHS[control].ravel()[:n]
    at = np.cumsum(size, dtype=np.int64) - size
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    rank = padded[at].astype(np.uint32)
    for k in range(1, int(size.max(initial=1))):
        rank |= np.where(size > k, padded[at + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return by_rank[rank]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text, end each document with ``END_ID`` and write the blocks to ``path``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    edges = frames.id_edges(docs)

    def encoded(batches):
        encode = encoder(definition)
        for batch in frames.slices(batches):
            ids = encode(frames.texts(batch))
            yield frames.table(batch.column("doc_id"), bucket=frames.id_bucket(batch.column("doc_id"), edges),
                               ids=pa.array(ids, pa.binary()))

    def blocks(batches):
        bucket, offset, held, size = None, 0, [], 0

        def block():
            nonlocal offset
            end = np.array([END_ID], "<u4").tobytes()
            ids = np.frombuffer(b"".join(x + end for _, x in held), "<u4")
            columns = [[bucket], [offset], [[d for d, _ in held]], [[len(x) // 4 + 1 for _, x in held]],
                       *([x.tobytes()] for x in pack(ids))]
            offset += len(ids)
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for b, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("bucket", "doc_id", "ids"))):
                if held and (b != bucket or size >= BLOCK_IDS):
                    yield block()
                    held, size = [], 0
                offset = offset if b == bucket else 0
                bucket = b
                held.append((doc, ids))
                size += len(ids) // 4 + 1
        if held:
            yield block()

    (frames.doc_columns(docs).mapInArrow(encoded, "doc_id long, bucket int, ids binary")
     .repartition("bucket").sortWithinPartitions("bucket", "doc_id", "ids")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32-bit bytes) of each document."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = {r.bucket: r.n for r in blocks.groupBy("bucket").agg(F.sum(length).alias("n")).collect()}
    starts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[b] for b in sorted(sizes))]).tolist()))

    def decoded(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row] for c in batch.schema.names}
                lengths = b["lengths"].values.to_numpy()
                ids = unpack(np.frombuffer(b["ids_by_rank"].as_py(), "<u4"),
                             *(np.frombuffer(b[c].as_py(), np.uint8) for c in ("control", "data")), int(lengths.sum()))
                ends = np.cumsum(lengths)
                start = starts[b["bucket"].as_py()] + b["offset"].as_py() + ends - lengths
                yield frames.table(b["doc_ids"].values, start=pa.array(start, pa.int64()), ids=pa.array(
                    [ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary()))

    return blocks.mapInArrow(decoded, "doc_id long, start long, ids binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token blocks of all documents, read them back and return place, length and checksum of each."""
    path = work_dir(spark, "tokens")
    write_tokens(frames.read_table(spark, data_dir, "documents"),
                 tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))
