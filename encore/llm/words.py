"""Words of whole texts as 64-bit hashes, computed over byte blocks in numpy.

A word is a run of characters other than space and the control characters tab to carriage
return. Every operator that compares words or windows of words builds on these hashes: two
different words share one with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 18
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_U64 = np.uint64
_RNG = np.random.default_rng(20240611)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_BYTE_VALUES[_SPACES] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEPS = tuple(_U64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                                 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, BLOCK_BYTES), _powers(_BASE_INVERSE, BLOCK_BYTES)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def map_texts(rows: DataFrame, run: Callable, schema) -> DataFrame:
    """`rows.mapInArrow(run, schema)` for rows that carry whole texts.

    A batch is held several times over by an executor and its Python workers, so a session that
    does not set the bytes of a batch gets a small bound. It changes no result.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, str(4 << 20))
    return rows.mapInArrow(run, schema)


@dataclass
class Words:
    """Words of consecutive texts: text i owns words[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `limit` bytes of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    lo = total = 0
    for i, n in enumerate(sizes.tolist()):
        if i > lo and total + n > limit:
            yield lo, i
            lo, total = i, 0
        total += n
    if lo < len(sizes):
        yield lo, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text in them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _hash_block(values: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    powers, inverse = _POWERS
    if len(data) > len(powers):  # one word longer than a block
        powers, inverse = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
    return np.add.reduceat(values[data] * powers[:len(data)], starts) * inverse[starts]


def find_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text; `fold_case` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = _IS_WORD[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    bounds = offsets[:-1]
    before[bounds[bounds < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    last = offsets[1:] - 1
    after[last[(last >= 0) & (last < len(data))]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    hashes = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + BLOCK_BYTES, side="right")))
        at = starts[lo]
        hashes[lo:hi] = _hash_block(values, data[at:ends[hi - 1]], starts[lo:hi] - at)
        lo = hi
    hashes = mix(hashes + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive words (at most five); none when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _STEPS[k]
    return mix(total)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct windows of a text; a text of fewer words is one window, one without words none."""
    if 0 < len(hashes) < size:
        return mix(windows(hashes, len(hashes)) + _U64(len(hashes)))
    return distinct_sorted(windows(hashes, size))
