"""Byte-pair encoding that encodes passages shared by many documents once.

Texts are cut where a rolling hash of their own bytes says so, hence a shared passage is cut
alike in every document. Chunks that occur in several documents are encoded once and
joined back to their documents. A cut may fall inside a token, so each join is repaired: the
words around it are encoded anew, over a growing stretch, until both ends agree with the ids
that are there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.pieces import WHITE, PieceEncoder, tokenizer_path
from wardstat.llm.seen_twice import FILTER_BITS, seen_twice_filter, suspected
from wardstat.llm.tables import read_table
from wardstat.llm.windows import byte_windows
from wardstat.session import shuffles_removed, work_folder

#: A cut falls on one byte in 2^CUT_BITS on average, and at least LEAST_CHUNK bytes after the last.
#: So most chunks are shorter than the lines and paragraphs that documents share.
CUT_BITS, LEAST_CHUNK = 6, 32
#: Shared chunks that travel together, on average.
PASSAGE = 4
#: Bits of the largest filter for shared chunks (128 MB).
MOST_BITS = 1 << 30
TEXTS = 500
#: Pieces that a worker remembers beside its chunks.
REMEMBERED = 200_000
#: What a document is stored as: its own encoded runs, the places of shared chunks, and the text of chunks new to its task.
#: Repeats of a text in one task hold only its key.
OWNER = "struct<doc_id: bigint, own: array<struct<place: int, part: binary>>>"
PARTS_DDL = """doc_id long, text_key binary, own array<struct<place: int, part: binary>>,
    places array<struct<place: int, chunk_key: binary>>, new array<struct<chunk_key: binary, chunk: string>>"""
PARTS = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.binary()),
    ("own", pa.list_(pa.struct([("place", pa.int32()), ("part", pa.binary())]))),
    ("places", pa.list_(pa.struct([("place", pa.int32()), ("chunk_key", pa.binary())]))),
    ("new", pa.list_(pa.struct([("chunk_key", pa.binary()), ("chunk", pa.string())]))),
])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of `TEXTS` rows, which bounds what Python holds at a time."""
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS))


def cut_chunks(data: bytes) -> list[bytes]:
    """The content-defined chunks of a text in UTF-8, none for an empty one; no character is cut apart."""
    ends, last = [], 0
    for at in np.flatnonzero(byte_windows(data, 8) >> np.uint64(64 - CUT_BITS) == 0).tolist():
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        if at - last >= LEAST_CHUNK:
            ends.append(at)
            last = at
    return [data[i:j] for i, j in zip([0, *ends], [*ends, len(data)]) if i < j]


def chunk_filter_bits(size: int) -> int:
    """Bits of a filter for the chunks of `size` bytes of text: 4 or more a chunk, up to `MOST_BITS`."""
    chunks = size // (LEAST_CHUNK + (1 << CUT_BITS))
    return max(FILTER_BITS, min(MOST_BITS, 1 << (4 * chunks).bit_length()))


def chunk_hashes(chunks: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each chunk."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks))


def passages(chunks: list[bytes], shared: list[bool]) -> Iterator[tuple[int, bool, bytes]]:
    """(place, shared or not, bytes) of neighbouring chunks taken together, as far as all are shared or none is.

    Shared ones are parted again after every chunk whose own hash says so, one in `PASSAGE` on average. So documents that
    differ in a few words still have most of their passages in common.
    """
    first = 0
    for n, chunk in enumerate(chunks, start=1):
        if n == len(chunks) or shared[n] != shared[first] or shared[first] and xxhash.xxh3_64_intdigest(chunk) % PASSAGE == 0:
            yield first, shared[first], b"".join(chunks[first:n])
            first = n


def token_bytes(encoder: PieceEncoder) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for.

    Such vocabularies write printable bytes as themselves and the others, in order, as the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}
    added = encoder.tokenizer.get_added_tokens_decoder()
    size = encoder.tokenizer.get_vocab_size()
    return [added[i].content.encode() if i in added else bytes(byte[c] for c in encoder.tokenizer.id_to_token(i)) for i in range(size)]


class ChunkEncoder:
    """Encodes texts and chunks, joins the ids of neighbouring chunks, and decodes ids."""

    def __init__(self, path: str):
        self.pieces = PieceEncoder(path, REMEMBERED)
        self.bytes = token_bytes(self.pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        return [np.frombuffer(x, self.pieces.dtype) for x in self.pieces.encode(texts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _starts(self, ids: np.ndarray) -> list[int]:
        """Where tokens begin a run of white space after something else: no token spans such a place."""
        texts = [self.bytes[i] for i in ids.tolist()]
        white = tuple(c.encode() for c in WHITE)
        return [n for n in range(1, len(texts)) if texts[n].startswith(white) and not texts[n - 1].endswith(white)]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring chunks' text, given those of each chunk."""
        reach = 16
        while True:
            tail, head = left[-reach:], right[:reach]
            starts, stops = self._starts(tail), self._starts(head)
            whole_left, whole_right = reach >= len(left), reach >= len(right)
            if (len(starts) > 1 or whole_left) and (len(stops) > 1 or whole_right):
                # One word more than the join can change on either side, to see the ids agree.
                a, a_word = (starts[-2], starts[-1]) if len(starts) > 1 else (0, 0)
                b_word, b = (stops[0], stops[1]) if len(stops) > 1 else (len(head), len(head))
                again = self.encode([self.decode(np.concatenate([tail[a:], head[:b]]))])[0]
                before, after = tail[a:a_word], head[b_word:b]
                agrees = np.array_equal(again[: len(before)], before) and np.array_equal(again[len(again) - len(after) :], after)
                if agrees or whole_left and whole_right:
                    if not agrees:
                        return self.encode([self.decode(np.concatenate([left, right]))])[0]
                    return np.concatenate([left[: len(left) - len(tail) + a], again, right[b:]])
            reach *= 4


_ENCODERS: dict[str, ChunkEncoder] = {}


def chunk_encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for the tokenizer file at `path`."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of `documents` (doc_id, text).

    `ids` are those of encoding the whole text with the byte-level vocabulary at `tokenizer`
    without adding special tokens, as binary little-endian unsigned 32-bit integers; `decoded`
    is the text they stand for. A null text counts as empty. Rows that repeat a doc_id, or have
    none, each get their own result. Other columns are left out.

    Documents without a shared chunk are encoded where they are read. Only the others are
    shuffled, and a text with many copies is put together once.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    distinct = lambda batch: (np.unique(chunk_hashes(cut_chunks(t.as_py().encode()))) for t in batch.column("text"))
    bits = chunk_filter_bits(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    with shuffles_removed(spark):
        seen = spark.sparkContext.broadcast(seen_twice_filter(texts.select("text"), distinct, bits))

    def results(coder: ChunkEncoder, doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [doc_ids, pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
            ["doc_id", "ids", "decoded"],
        )

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chunk_encoder(tokenizer)
        for some in slices(batches):
            own = [not suspected(chunk_hashes(cut_chunks(t.as_py().encode())), seen.value).any() for t in some.column("text")]
            some = some.filter(pa.array(own, pa.bool_()))
            yield results(coder, some.column("doc_id"), coder.encode(some.column("text").to_pylist()))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chunk_encoder(tokenizer)
        sent: set[bytes] = set()
        for batch in slices(batches):
            rows, runs = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = text.as_py().encode()
                chunks = cut_chunks(data)
                shared = suspected(chunk_hashes(chunks), seen.value).tolist()
                if not any(shared):
                    continue
                key = xxhash.xxh3_128_digest(data)
                own, places, new = [], [], []
                rows.append((doc_id, key, own, places, new))
                if key in sent:
                    continue
                # Neighbouring chunks of this document alone stay together as one and are encoded here.
                for n, is_shared, data in passages(chunks, shared):
                    if not is_shared:
                        own.append({"place": n})
                        runs.append((own[-1], data.decode()))
                        continue
                    chunk_key = xxhash.xxh3_128_digest(data)
                    places.append({"place": n, "chunk_key": chunk_key})
                    if chunk_key not in sent:
                        new.append({"chunk_key": chunk_key, "chunk": data.decode()})
                    sent.add(chunk_key)
                sent.add(key)
            for (part, _), ids in zip(runs, coder.encode([t for _, t in runs])):
                part["part"] = ids.tobytes()
            if len(sent) > REMEMBERED:
                sent.clear()
            yield pa.RecordBatch.from_pylist([dict(zip(PARTS.names, row)) for row in rows], PARTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chunk_encoder(tokenizer)
        for batch in batches:
            ids = coder.encode(batch.column("chunk").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("chunk_key"), pa.array([i.tobytes() for i in ids], pa.binary())], ["chunk_key", "part"])

    def assembled(coder: ChunkEncoder, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for owner, shared in zip(batch.column("owner").to_pylist(), batch.column("shared").to_pylist()):
            at = {p["place"]: p["part"] for p in [*(owner["own"] if owner else ()), *shared]}
            done: list[np.ndarray] = []
            for place in sorted(at):
                right = np.frombuffer(at[place], coder.pieces.dtype)
                if done:
                    # Only the last ids before a join can change: leave the others as they are.
                    right = coder.join(done.pop(), right)
                cut = max(0, len(right) - 256)
                starts = coder._starts(right[cut:])
                keep = cut + starts[0] if starts else 0
                done += [right[:keep], right[keep:]] if keep else [right]
            yield np.concatenate(done)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chunk_encoder(tokenizer)
        for batch in slices(batches):
            ids = pa.array([i.tobytes() for i in assembled(coder, batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), ids], ["text_key", "ids"])

    def assemble_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Decodes too: a second step in the same task would be a second worker with an encoder of its own.
        coder = chunk_encoder(tokenizer)
        for batch in slices(batches):
            yield results(coder, batch.column("owner").field("doc_id"), list(assembled(coder, batch)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chunk_encoder(tokenizer)
        for batch in slices(batches):
            yield results(coder, batch.column("doc_id"), [np.frombuffer(i, coder.pieces.dtype) for i in batch.column("ids").to_pylist()])

    def put_together(parts: DataFrame) -> DataFrame:
        return parts.groupBy("text_key").agg(
            F.first("owner", ignorenulls=True).alias("owner"), F.collect_set(F.when(F.col("part").isNotNull(), F.struct("place", "part"))).alias("shared")
        )

    folder = work_folder(spark, "chunks")
    texts.mapInArrow(parts, PARTS_DDL).write.option("compression", "zstd").parquet(f"{folder}/documents")
    stored = spark.read.schema(PARTS_DDL).parquet(f"{folder}/documents")
    # Written too, as both kinds of text below read it.
    chunks = stored.select(F.inline("new")).groupBy("chunk_key").agg(F.first("chunk").alias("chunk"))
    ids_of_chunks = "chunk_key binary, part binary"
    with shuffles_removed(spark):
        chunks.mapInArrow(encode, ids_of_chunks).write.parquet(f"{folder}/chunks")
    encoded = spark.read.schema(ids_of_chunks).parquet(f"{folder}/chunks")
    # A text with a run of its own has no copy, as copies share all their chunks. So its ids go straight to its one
    # document; those of other texts are put together once and joined to every copy.
    single = F.size("own") > 0
    nobody = F.lit(None).cast(OWNER).alias("owner")
    placed = stored.select("text_key", single.alias("single"), F.inline("places")).join(encoded, "chunk_key")
    placed = placed.select("text_key", nobody, "place", "part", "single")
    owned = stored.where(single).select(
        "text_key", F.struct("doc_id", "own").alias("owner"), F.lit(None).cast("int").alias("place"), F.lit(None).cast("binary").alias("part")
    )
    result = "doc_id long, ids binary, decoded string"
    singles = put_together(placed.where("single").drop("single").union(owned)).mapInArrow(assemble_single, result)
    copied = put_together(placed.where("NOT single").drop("single")).mapInArrow(assemble, "text_key binary, ids binary")
    copies = stored.where(~single).select("doc_id", "text_key").join(copied, "text_key").select("doc_id", "ids")
    return texts.mapInArrow(alone, result).union(singles).union(copies.mapInArrow(decode, result))


def with_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents, and the columns `more`."""
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"), *more,
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode it again, and return digests of both."""
    return with_digests(encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json")))
