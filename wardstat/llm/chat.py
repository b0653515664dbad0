"""Conversations as training text that can be read back exactly.

The text follows a small grammar: a turn is an opening mark, the role, a middle mark, what was
said and a closing mark. A backslash before a mark, or before another backslash, makes it plain
text. Each turn is first written as it is and parsed again. Where the parser recovers something
else, the mark or backslash that misled it is escaped, until both agree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.session import work_folder

OPEN, SAYS, CLOSE, ESCAPE = "<turn>", "<says>", "</turn>", "\\"
CONTROL = (ESCAPE, OPEN, SAYS, CLOSE)
TOKEN = re.compile("(?P<plain>{0}(?:{0}|{1}|{2}|{3}))|{1}|{2}|{3}".format(*map(re.escape, CONTROL)))
#: Code points after which a long conversation goes on in another row.
ROW_CHARS = 1 << 20

ROWS = "conv_id long, part int, last boolean, text string, loss array<struct<start: int, end: int>>"


def parse(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Each mark of `text` with the plain text before it, and where that text starts and ends.

    What follows the last mark comes with an empty mark.
    """
    plain, start, at = [], 0, 0
    for token in TOKEN.finditer(text):
        plain.append(text[at : token.start()])
        at = token.end()
        if token["plain"]:
            plain.append(token["plain"][len(ESCAPE) :])
        else:
            yield token[0], "".join(plain), start, token.start()
            plain, start = [], at
    yield "", "".join(plain) + text[at:], start, len(text)


def escaped(text: str, mark: str) -> str:
    """`text` written so that the parser, reading up to `mark`, recovers it."""
    conflicts: list[str] = []
    while True:
        written = re.sub("|".join(map(re.escape, conflicts)), lambda m: ESCAPE + m[0], text) if conflicts else text
        found, recovered, _, end = next(parse(written + mark))
        if (found, recovered, end) == (mark, text, len(written)):
            return written
        # The first character that differs belongs to what the parser took for its own.
        same = next((n for n, (a, b) in enumerate(zip(text, recovered)) if a != b), min(len(text), len(recovered)))
        taken = next(c for c in CONTROL if text.startswith(c, same))
        # A mark that is escaped already was misread with the backslash before it.
        conflicts.append(ESCAPE if taken in conflicts else taken)


def written_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the grammar, and where what was said starts and ends in it."""
    head, said = OPEN + escaped(role, SAYS) + SAYS, escaped(text, CLOSE)
    return f"{head}{said}{CLOSE}\n", len(head), len(head) + len(said)


def format_conversations(turns: DataFrame, folder: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Write `turns` (conv_id, turn, role, text) as training texts to `folder` and return what it holds.

    Returns (conv_id, part, last, text, loss). `loss` holds the stretches of `text`, in code points,
    that a model learns from: what the roles `learned` said. A conversation is one row;
    only one of over a million characters goes on in further rows, numbered by `part`.

    Turns follow one another by `turn`, those without one first and equal ones by role and text.
    Repeated rows stay. A null role or text counts as empty. Turns without a conv_id make up
    one conversation without an id. Other columns are left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[str] = []
        loss: list[dict] = []
        conversation, part, size = None, 0, 0

        def row(last: bool) -> dict:
            return {"conv_id": conversation, "part": part, "last": last, "text": "".join(pieces), "loss": loss}

        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if pieces and (conv_id != conversation or size >= ROW_CHARS):
                    rows.append(row(conv_id != conversation))
                    part = part + 1 if conv_id == conversation else 0
                    pieces, loss, size = [], [], 0
                conversation = conv_id
                piece, start, end = written_turn(role, text)
                if role in learned:
                    loss.append({"start": size + start, "end": size + end})
                pieces.append(piece)
                size += len(piece)
            yield pa.RecordBatch.from_pylist(rows, ROW_TYPE)
        if pieces:
            yield pa.RecordBatch.from_pylist([row(True)], ROW_TYPE)

    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = turns.select("conv_id", "turn", *said).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered.select("conv_id", "role", "text").mapInArrow(write, ROWS).write.option("compression", "zstd").parquet(folder)
    return turns.sparkSession.read.parquet(folder)


ROW_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("last", pa.bool_()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def conversation_digests(written: DataFrame) -> DataFrame:
    """What each written conversation says when it is parsed again, as one row of counts and digests.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the SHA-256
    of role, line feed, text and line feed of every turn, and of all learned text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, said, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for batch in batches:
            rows = []
            for n in range(batch.num_rows):
                text = batch.column("text")[n].as_py()
                for mark, plain, _, _ in parse(text):
                    if mark in (SAYS, CLOSE):
                        turns.update(f"{plain}\n".encode())
                    n_turns += mark == CLOSE
                for span in batch.column("loss")[n].as_py():
                    learned = next(parse(text[span["start"] : span["end"]]))[1]
                    said.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
                if batch.column("last")[n].as_py():
                    rows.append((batch.column("conv_id")[n].as_py(), n_turns, turns.hexdigest(), loss_chars, said.hexdigest(), chars))
                    turns, said, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            yield pa.RecordBatch.from_pylist([dict(zip(DIGEST_TYPE.names, r)) for r in rows], DIGEST_TYPE)

    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    # Only conversations of several rows have to be brought together.
    whole, parted = written.where("part = 0 AND last"), written.where("part > 0 OR NOT last")
    parted = parted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.mapInArrow(read, columns).union(parted.mapInArrow(read, columns))


DIGEST_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
    ("formatted_chars", pa.int64()),
])


def formatted_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Write `turns` as training texts to a new folder, read them back and return their digests."""
    return conversation_digests(format_conversations(turns, work_folder(spark, "conversations")))
