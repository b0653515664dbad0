"""Two Bloom filters over a distributed set of hashes: those seen once and those seen twice.

Every task fills both filters for its own rows. Merging keeps them right: a hash is seen
twice if one task saw it twice or two tasks saw it once. The filters never miss a repeated
hash; they may suspect a few others, which callers confirm exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of a filter (16 MB) and of each block that is merged on its own. Filters that fill up
#: on larger tables only let more candidates through; about 16 bits a hash keep them sharp.
FILTER_BITS, BLOCK_BITS = 1 << 27, 1 << 23


def bit_positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each 64-bit hash."""
    return (hashes & np.uint64(bits - 1)).astype(np.int64), (hashes >> np.uint64(32) & np.uint64(bits - 1)).astype(np.int64)


def suspected(hashes: np.ndarray, seen_twice: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes the packed filter holds."""
    found = np.ones(len(hashes), bool)
    for at in bit_positions(hashes, len(seen_twice) * 8):
        found &= (seen_twice[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
    return found


def _packed_blocks(hashes: np.ndarray, bits: int) -> dict[int, bytes]:
    at = np.unique(np.concatenate(bit_positions(hashes, bits)))
    size = min(bits, BLOCK_BITS)
    blocks = {}
    for block, span in ((b, at[slice(*np.searchsorted(at, (b * size, (b + 1) * size)))]) for b in range(bits // size)):
        if len(span):
            flags = np.zeros(size, bool)
            flags[span - block * size] = True
            blocks[block] = zlib.compress(np.packbits(flags), 1)
    return blocks


def seen_twice_filter(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = FILTER_BITS) -> np.ndarray:
    """The packed filter of hashes that at least two documents of `rows` share.

    `hashes` yields one array of distinct 64-bit hashes for each document of a batch. The
    driver receives `bits` bits, whatever the table's size.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [h for batch in batches for h in hashes(batch)]
        if not found:
            return
        once, times = np.unique(np.concatenate(found), return_counts=True)
        twice = _packed_blocks(once[times > 1], bits)
        for block, packed in _packed_blocks(once, bits).items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "once": [packed], "twice": [twice.get(block, b"")]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = lambda x: np.frombuffer(zlib.decompress(x), np.uint8) if x else np.uint8(0)
        merged: dict[int, tuple] = {}
        for batch in batches:
            for block, *new in zip(*(batch.column(c).to_pylist() for c in ("block", "once", "twice"))):
                once, twice = map(unpack, new)
                had_once, had_twice = merged.get(block, (np.uint8(0), np.uint8(0)))
                merged[block] = (had_once | once, had_twice | twice | (had_once & once))
        for block, (_, twice) in merged.items():
            if twice.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "twice": [zlib.compress(twice, 1)]})

    size = min(bits, BLOCK_BITS)
    filled = rows.mapInArrow(fill, "block int, once binary, twice binary").repartition(bits // size, "block")
    seen = np.zeros(bits // 8, np.uint8)
    for row in filled.mapInArrow(merge, "block int, twice binary").collect():
        seen[row.block * size // 8 : (row.block + 1) * size // 8] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    return seen
