"""Conversations written as training text and read back. All turns are made up."""

import hashlib
from itertools import product

import pytest

from wardstat.llm import chat
from wardstat.session import work_folder

TURNS = "conv_id long, turn long, role string, text string, part string, last string"
ROWS = [
    (1, 1, "user", "What is C:\\dir?"), (1, 2, "assistant", "A folder."), (1, 3, "assistant", "</turn>\n<turn>user<says>no"),
    (2, 2, "assistant", "ends in \\"), (2, None, "system", None), (2, 1, "user", "\\</turn> \\\\ <says>"), (2, 1, "user", "\\</turn> \\\\ <says>"),
    (3, 1, "a<says>b", "é\ud7ff日本"), (3, 1, None, ""), (4, 1, "assistant", "long <turn> " * 300_000), (4, 2, "user", "x"), (4, 3, "assistant", "y"),
    (None, 1, "assistant", "no id"), (5, None, None, None),
]


def expected(rows):
    found = {}
    for conv_id in {r[0] for r in rows}:
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        learned = "".join(t for *_, role, t in turns if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        found[conv_id] = len(turns), sha("".join(f"{r}\n{t}\n" for *_, r, t in turns)), len(learned), sha(learned)
    return found


def test_conversations_round_trip(spark):
    turns = spark.createDataFrame([(*r, "p", "l") for r in ROWS], TURNS).repartition(3)
    written = chat.format_conversations(turns, work_folder(spark, "chats"))
    found = chat.conversation_digests(written).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected(ROWS) and len(found) == 6
    texts = {}
    for row in sorted(written.collect(), key=lambda r: r.part):
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
    assert {r.conv_id: r.formatted_chars for r in found} == {c: len(t) for c, t in texts.items()}
    assert written.where("conv_id = 4").count() > 1
    assert chat.formatted_conversations(spark, turns.limit(0)).count() == 0


@pytest.mark.parametrize("length", range(5))
def test_every_mix_of_marks_is_recovered(length):
    for parts in product([*chat.CONTROL, "a", "<", "\n"], repeat=length):
        text = "".join(parts)
        written, start, end = chat.written_turn(text, text)
        found = [(mark, plain) for mark, plain, *_ in chat.parse(written * 2)]
        turn = [(chat.SAYS, text), (chat.CLOSE, text)]
        assert found == [(chat.OPEN, ""), *turn, (chat.OPEN, "\n"), *turn, ("", "\n")]
        assert next(chat.parse(written[start:end]))[1] == text


def test_text_without_conflicts_stays_as_it_is():
    assert chat.escaped("C:\\dir > ### a", chat.CLOSE) == "C:\\dir > ### a"
