"""Near-duplicate documents by SimHash fingerprints, joined through Golay codewords.

The perfect Golay code puts every 23-bit word within 3 bits of exactly one codeword, its
home. A word that differs by one bit has a home at most 4 bits away. So a fingerprint is cut
into three segments; of two fingerprints with 3 differing bits or fewer, at most one segment
differs in more than one bit, and the other two agree in this way: the home codewords of one
fingerprint are among the nearby codewords of the other. Both sides of the join are keyed by
such pairs of codewords, and the few fingerprints that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table
from wardstat.operators.graph import linked_components
from wardstat.session import checkpoint_root

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
GENERATOR = 0b110001110101
#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HASH_SEED = 42


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words divided by the generator; equal ones differ by a codeword."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def nearby_errors() -> np.ndarray:
    """For each syndrome the error patterns of up to 4 bits that lead to a codeword, smallest first.

    Rows are filled up with -1.
    """
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist()):
        found[syndrome].append(pattern)
    most = max(map(len, found))
    return np.array([row + [-1] * (most - len(row)) for row in found])


def codeword_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows and keys of home codeword pairs, then rows and keys of nearby codeword pairs."""
    errors, near = nearby_errors(), []
    for low, width in SEGMENTS:
        words = (fingerprints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        fix = errors[syndromes(words)]
        # The upper 12 bits of a codeword are its number.
        near.append(np.where(fix < 0, -1, (words[:, None] ^ fix) >> 11))
    homes, around, rows = [], [], []
    for n, (a, b) in enumerate(combinations(near, 2)):
        homes.append(n << 24 | a[:, 0] << 12 | b[:, 0])
        row, i, j = np.nonzero((a >= 0)[:, :, None] & (b >= 0)[:, None, :])
        around.append(n << 24 | a[row, i] << 12 | b[row, j])
        rows.append(row)
    every = np.tile(np.arange(len(fingerprints)), len(homes))
    return every, np.concatenate(homes), np.concatenate(rows), np.concatenate(around)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats counted; 0 without words.

    Words are parted by ASCII white space, A-Z in lower case. A text with fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `documents` (doc_id, text).

    Documents link when their fingerprints differ in at most `max_bits` bits, 3 at most.
    `fingerprint` is 16 hexadecimal digits, `component_id` the smallest doc_id reachable over
    links, the document itself included. Null and blank texts have fingerprint 0, linked like
    any other. Rows with a null doc_id link as well but name no component; a component
    of such rows only has a null component_id. Other columns are left out.

    Copies share a fingerprint, and only distinct fingerprints are joined, so a group of
    copies costs one row there however large it is.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    checkpoint_root(documents.sparkSession)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(t.as_py(), shingle_words) for t in batch.column("text"))
            values = np.fromiter(found, np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _signed(values)], ["doc_id", "fp"])

    def keys(near: bool):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 4096):
                    values = batch.column("fp").slice(at, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
                    row, key = codeword_keys(values)[2 * near : 2 * near + 2]
                    yield pa.RecordBatch.from_arrays([pa.array(key), _signed(values[row])], ["key", "fp"])

        return rows

    marked = documents.select("doc_id", "text").mapInArrow(fingerprints, "doc_id long, fp long").checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    home = distinct.select("fp").mapInArrow(keys(False), "key long, fp long").alias("a")
    near = distinct.select("fp").mapInArrow(keys(True), "key long, fp long").alias("b")
    differing = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") != F.col("b.fp")) & (differing <= max_bits)
    links = home.join(near.hint("merge"), met).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
    labels = linked_components(links)
    grouped = distinct.join(labels.hint("merge"), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest.hint("merge"), "component").select("fp", "component_id")
    return marked.join(components.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, up to 3 bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
