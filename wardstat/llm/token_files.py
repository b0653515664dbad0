"""Token files for training: flat unsigned integers plus 64-bit document offsets.

A folder of token files holds, for each part in ascending order of document id,

* a `.bin` file: the ids of its documents one after another, as little-endian unsigned
  integers of 2 bytes (4 for vocabularies of more than 65,536 ids), and
* an `.idx` file: where each document starts in it, counted in ids, as little-endian
  unsigned 64-bit integers, with the part's length as a last entry.

Parts are written side by side. Where a part begins among all ids is the prefix sum of the
part lengths before it, a table of one row per file. Readers map the files into memory.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.folders import open_folder
from wardstat.llm.pieces import piece_encoder, tokenizer_path
from wardstat.llm.tables import read_table
from wardstat.session import work_folder

#: Texts encoded, and ids read back, at a time.
TEXTS, IDS = 500, 1 << 22


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Encode `documents` (doc_id, text) into token files in `folder`, in ascending doc_id order.

    Returns (part, slot, doc_id, file): where each document went, also stored in `folder`.
    A null text counts as empty, rows with a null doc_id come first, and rows that share a
    doc_id are neighbours in no set order. `end_id`, if given, follows every document. Other
    columns are left out. Documents are dealt out by ranges of doc_id, so a hot source
    spreads over all parts. A task that runs again writes files of its own; the stored rows
    name those of the attempt that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        width = encoder.dtype.itemsize
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        file = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        ends, out = [0], None
        for batch in batches:
            out = out or files.open_output_stream(posixpath.join(root, f"{file}.bin"))
            slot = len(ends) - 1
            for at in range(0, batch.num_rows, TEXTS):
                for ids in encoder.encode([t or "" for t in batch.column("text").slice(at, TEXTS).to_pylist()]):
                    out.write(ids + end)
                    ends.append(ends[-1] + (len(ids) + len(end)) // width)
            n = batch.num_rows
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * n, pa.int32()), "slot": pa.array(range(slot, slot + n), pa.int64()),
                "doc_id": batch.column("doc_id"), "file": [file] * n,
            })
        if out:
            out.close()
            with files.open_output_stream(posixpath.join(root, f"{file}.idx")) as index:
                index.write(np.array(ends, "<u8").tobytes())

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part int, slot long, doc_id long, file string").write.parquet(f"{folder}/documents")
    return documents.sparkSession.read.parquet(f"{folder}/documents")


def _mapped(files: fs.FileSystem, path: str) -> pa.NativeFile:
    """The file mapped into memory, or opened for reads by range where it is not on a mounted disk."""
    return pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the token files of `folder`.

    `start` counts the ids of all documents before it; `ids` is binary, as little-endian
    unsigned 32-bit integers.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            found = []
            for file in batch.column("file").to_pylist():
                with _mapped(files, posixpath.join(root, f"{file}.idx")) as index:
                    found.append(int.from_bytes(index.read_at(8, index.size() - 8), "little"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("file"), pa.array(found, pa.int64())], ["part", "file", "length"]
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for row, file in enumerate(batch.column("file").to_pylist()):
                base, doc_ids = batch.column("base")[row].as_py(), batch.column("rows")[row].values.field("doc_id")
                with _mapped(files, posixpath.join(root, f"{file}.idx")) as index:
                    at = np.frombuffer(index.read_at(index.size(), 0), "<u8").astype(np.int64)
                with _mapped(files, posixpath.join(root, f"{file}.bin")) as tokens:
                    width = tokens.size() // max(1, int(at[-1])) or 2
                    first = 0
                    while first < len(at) - 1:
                        last = max(first + 1, int(np.searchsorted(at, at[first] + IDS, "right")) - 1)
                        span = at[first : last + 1]
                        raw = tokens.read_at(int(span[-1] - span[0]) * width, int(span[0]) * width)
                        ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": doc_ids.slice(first, last - first),
                            "start": pa.array(span[:-1] + base), "n_tokens": pa.array(np.diff(span)),
                            "ids": pa.array([ids[i:j].tobytes() for i, j in zip(span[:-1] - span[0], span[1:] - span[0])], pa.binary()),
                        })
                        first = last

    # A part lists its own documents; they are as many as one task wrote.
    rows = F.sort_array(F.collect_list(F.struct("slot", "doc_id"))).alias("rows")
    parts = spark.read.parquet(f"{folder}/documents").groupBy("part", "file").agg(rows)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = parts.select("part", "file").mapInArrow(lengths, "part int, file string, length long")
    bases = ends.select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    # One short row for each file: small enough to send to every task.
    dealt = parts.repartition(spark.sparkContext.defaultParallelism * 4, "part").join(F.broadcast(bases), "part")
    return dealt.select("file", "base", "rows").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files with the 49k word vocabulary and check them by reading back.

    One row per document: doc_id, start, n_tokens with the end id 2, and the crc32 of its ids.
    """
    folder = work_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
