"""Words of many texts at once: where they stand and a 64-bit hash of each.

Texts arrive as Arrow columns and are worked on as one byte array, so no
Python code runs per word. A word is a run of bytes other than ASCII white
space; A-Z hash like a-z.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = np.arange(256)
WHITE = np.isin(BYTES, [9, 10, 11, 12, 13, 32])
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(LOWER)


class Words(NamedTuple):
    """Words in text order; those of text ``t`` are ``first[t]`` up to ``first[t + 1]``.

    ``bounds`` are the byte positions where the texts begin and end in ``body``.
    """

    body: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray


@cache
def reuse_memory() -> None:
    """Let this process keep up to 64 MB of freed memory, so that arrays of the next piece need no new pages.

    Without it, fetching and clearing pages takes longer than the work on short pieces. Only
    the GNU C library has this setting; elsewhere nothing changes.
    """
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        trim_threshold, map_threshold = -1, -3
        library.mallopt(trim_threshold, 1 << 26)
        library.mallopt(map_threshold, 1 << 25)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take about ``limit`` bytes; no text is cut."""
    reuse_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array) -> Words:
    """Every word of every text, with its byte positions and hash."""
    body, bounds = text_bytes(texts)
    solid = np.zeros(len(body) + 2, bool)
    solid[1:-1] = ~WHITE[body]
    begins = solid[1:-1] & ~solid[:-2]
    closes = solid[1:-1] & ~solid[2:]
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(body))]
    begins[inner] = solid[inner + 1]
    closes[inner - 1] = solid[inner]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    if len(starts):
        place = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        weights = mix(np.arange(lengths.max())) | np.uint64(1)
        codes = mix(np.add.reduceat(BYTE_CODES[body[solid[1:-1]]] * weights[place], offsets))
    else:
        codes = np.zeros(0, np.uint64)
    return Words(body, bounds, starts, ends, codes, np.searchsorted(starts, bounds))


def find_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(words.first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([words.codes, np.zeros(size, np.uint64)])
    weights = mix(np.arange(size) + 1000) | np.uint64(1)
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    used = np.repeat(np.minimum(counts, size), made)
    total = used.astype(np.uint64)
    for k in range(size):
        total = total + np.where(k < used, padded[at + k] * weights[k], np.uint64(0))
    return mix(total), first


def characters_before(body: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points that begin before each byte position of ``body``."""
    return np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])[at]
