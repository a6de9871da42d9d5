"""Words of texts: their hashes, and token ids put together from those of distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MAX_WORDS = 600_000

_random = np.random.default_rng(20_011)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_PLACE = _random.integers(1, 1 << 63, 1 << 16, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes of all texts, starts and ends of their words, and the number of words of each.

    Words are runs of bytes other than ASCII white space.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edge = np.flatnonzero(np.diff((data == 32) | ((data >= 9) & (data <= 13)), prepend=True))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return data, start, end, np.diff(np.searchsorted(start, ends), prepend=0)


def hashes_at(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words at these places."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    value = _BYTE[data[np.repeat(start, size) + place]] * _PLACE[place & 0xFFFF]
    return mix(np.add.reduceat(value, first) + size.astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts one after the other, and the number of words of each."""
    data, start, end, counts = word_places(texts)
    return hashes_at(data, start, end), counts


class WordIds:
    """Token ids of words as little-endian 32-bit bytes; each distinct word is encoded once.

    A word stands for itself with a space before it, and for itself alone if it starts with a space.
    ``parts`` cuts a word into such words where no token can go over the cut. The first
    ``MAX_WORDS`` words are remembered, which are enough to hold the frequent ones.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], parts: Callable[[str], list[str]]):
        self.encode, self.parts = encode, parts
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.ListArray) -> pa.BinaryArray:
        """The ids of each text, given as its words."""
        words = texts.flatten().dictionary_encode()
        used = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.known
        room = len(known) < MAX_WORDS
        new = {w: self.parts(w) for w in used if w not in known}
        atoms = list(set().union(*new.values()) - known.keys())
        known.update(zip(atoms, self.encode(atoms)))
        known.update({w: b"".join(map(known.__getitem__, p)) for w, p in new.items() if len(p) != 1 or p[0] != w})
        ids = pa.array(list(map(known.__getitem__, used)), pa.binary()).take(words.indices)
        if not room:
            for w in (new.keys() | set(atoms)):
                del known[w]
        return _joined(ids, texts.offsets.to_numpy())


def _joined(values: pa.BinaryArray, edges: np.ndarray) -> pa.BinaryArray:
    """Join neighbouring values; the edges say where each run of them begins and ends."""
    if not len(values):
        return pa.array([b""] * (len(edges) - 1), pa.binary())
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, np.int32)[values.offset:][edges - edges[0]]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(places), data])
