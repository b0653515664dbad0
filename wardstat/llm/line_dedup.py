"""Dropping lines that repeat across documents, all but in the first document that holds them.

A first pass notes in two Bloom filters which line hashes occur once and which twice. Only
lines that the second filter suspects are shuffled, to confirm by their text that they repeat
and to choose the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.seen_twice import seen_twice_filter, suspected
from wardstat.llm.tables import read_table

#: Keys with fewer code points never count as repeats.
LEAST_KEY = 10


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line: ASCII white space stripped from both ends, A-Z in lower case."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def is_long(key: bytes) -> bool:
    """Whether a key has enough code points to count."""
    return len(key) >= LEAST_KEY and (len(key) >= 4 * LEAST_KEY or len(key.decode()) >= LEAST_KEY)


def _distinct_keys(text: str | None) -> tuple[list[bytes], np.ndarray]:
    keys = list(filter(is_long, set(line_keys(text))))
    return keys, np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def drop_repeated_lines(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped, carried) for each row of `documents` (doc_id, text).

    Lines are parted by a line feed; a null or empty text is one empty line. A line goes when
    its key has at least 10 code points, occurs in at least two doc_ids, and this one is not the
    smallest of them. The others stay as they are. Rows that repeat a doc_id count as one
    document. Rows with a null doc_id keep all their lines and make no other line a repeat.
    `carried` holds the columns named by `carry` in a struct, so that no name can clash.

    A line held by very many documents is first reduced in each task; joining it back makes
    one hot key, which adaptive execution splits.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    seen = spark.sparkContext.broadcast(
        seen_twice_filter(texts.select("text"), lambda batch: (_distinct_keys(t.as_py())[1] for t in batch.column("text")))
    )

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                keys, hashes = _distinct_keys(text.as_py())
                again = [keys[i] for i in np.flatnonzero(suspected(hashes, seen.value))]
                found += again
                ids += [doc_id] * len(again)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, repeated in zip(batch.column("text"), batch.column("repeated")):
                text, repeated = text.as_py() or "", set(repeated.as_py() or ())
                each = text.split("\n")
                left = [line for line, key in zip(each, line_keys(text)) if key not in repeated] if repeated else each
                texts.append("\n".join(left) if repeated else text)
                lines.append(len(each))
                dropped.append(len(each) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), batch.column("carried")],
                ["doc_id", "text", "n_lines", "n_dropped", "carried"],
            )

    lines = texts.mapInArrow(suspects, "doc_id long, key binary")
    repeated = (
        lines.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        .select("key", "first", F.octet_length("key").alias("size"))
    )
    # With the size as a second join key both sides are shuffled for the join itself. Only then can
    # adaptive execution split a line that very many documents hold.
    drops = lines.withColumn("size", F.octet_length("key")).join(repeated, ["key", "size"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_set("key").alias("repeated"))
    carried = F.struct(F.lit(None).cast("boolean").alias("_"), *(documents[c] for c in carry)).alias("carried")
    rows = documents.select("doc_id", "text", carried).join(drops, "doc_id", "left").select("doc_id", "text", "carried", "repeated")
    kind = rows.schema["carried"].dataType.simpleString()
    return rows.mapInArrow(keep, f"doc_id long, text string, n_lines long, n_dropped long, carried {kind}")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after dropping repeats from every document, with the digest of what is kept."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)
