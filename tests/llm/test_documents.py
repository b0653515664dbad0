"""Text operators on small made-up documents, against plain single-process versions."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from wardstat.llm import chunk_reuse, line_dedup, pieces, simhash, token_files
from wardstat.session import work_folder

DOCS = "doc_id long, text string, key string, component string"
SHARED = " ".join(f"shared{n} passage, é" for n in range(400))
# Made-up texts: nulls, blanks, odd spaces, long words, copies, texts that hold special tokens.
TEXTS = [
    None, "", " ", "\n", "One line that repeats\nown line one", "  ONE LINE that repeats \t\nown line two", "short\nshort", "short",
    "a  b   c\t\td \x85e\xa0f", "<|endoftext|> ends<|endoftext|>here", "x" * 5000, "\0 zero \0", "İstanbul, ΟΔΟΣ! ½, don't it's",
    "start " + SHARED + " end", "another" + SHARED + "tail", SHARED, SHARED, "日本語 テキスト。" * 700, "日本語 テキスト。" * 700 + "終",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, t, "k", "c") for n, t in enumerate(TEXTS)] + [(None, TEXTS[4], None, None), (4, TEXTS[4], "k", "c")]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_the_whole_text(name):
    own, whole = pieces.PieceEncoder(pieces.tokenizer_path(name)), tokenizer(name)
    rng = np.random.default_rng(3)
    letters = list(" \n\t ab'sé!1́İ<|>\x1c\x85½.,")
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(letters, rng.integers(0, 25))) for _ in range(2000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, own.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_chunked_encoding_equals_the_whole_text(documents, nothing):
    path = pieces.tokenizer_path("byte_bpe_50k.json")
    whole = tokenizer("byte_bpe_50k.json")
    found = chunk_reuse.encode_documents(documents, path).collect()
    texts = {n: t or "" for n, t in enumerate(TEXTS)} | {None: TEXTS[4]}
    assert len(found) == documents.count()
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]
    assert chunk_reuse.encode_documents(nothing, path).count() == 0


def test_no_task_holds_two_encoders(documents):
    """Two Python steps in one task are two workers, each with its own vocabulary and remembered pieces."""
    plan = chunk_reuse.encode_documents(documents, pieces.tokenizer_path("byte_bpe_50k.json"))._jdf.queryExecution().sparkPlan()

    def most(node, above=0):
        name = node.nodeName()
        above = 0 if "Join" in name or "Aggregate" in name else above + (name == "MapInArrow")
        below = node.children()
        return max([above, *(most(below.apply(n), above) for n in range(below.size()))])

    assert most(plan) == 1


def test_short_shared_passages_have_chunks_of_their_own():
    # Made-up words: each passage of some 300 bytes stands in two texts that differ otherwise.
    rng = np.random.default_rng(7)
    words = lambda count: " ".join("".join(w) for w in rng.choice(list("abcdefghij"), (count, 5))).encode()
    met = 0
    for _ in range(50):
        passage = words(50)
        a, b = (set(chunk_reuse.cut_chunks(words(100) + passage + words(100))) for _ in range(2))
        met += bool(a & b)
    assert met >= 40


def test_joins_are_repaired_wherever_a_text_is_cut():
    coder = chunk_reuse.ChunkEncoder(pieces.tokenizer_path("byte_bpe_50k.json"))
    text = "The quick  brown\n\n fox's tail, 12345 jumped<|endoftext|> over\tit   all!!!  "
    whole = coder.encode([text])[0].tolist()
    for at in range(1, len(text)):
        assert coder.join(*coder.encode([text[:at], text[at:]])).tolist() == whole, at


def test_token_files_round_trip(spark, documents, nothing):
    folder = work_folder(spark, "tokens")
    token_files.write_token_files(documents, folder, pieces.tokenizer_path("word_bpe_49k.json"), end_id=2)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    whole, at = tokenizer("word_bpe_49k.json"), 0
    texts = {n: t or "" for n, t in enumerate(TEXTS)} | {None: TEXTS[4]}
    assert [r.doc_id for r in found] == [None, *sorted([*range(len(TEXTS)), 4])]
    for row in found:
        want = [*whole.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (at, len(want))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(want, "<u4").tobytes())
        at += len(want)
    empty = work_folder(spark, "tokens")
    token_files.write_token_files(nothing, empty, pieces.tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, empty).count() == 0


def plain_line_dedup(rows):
    white = " \t\n\x0b\x0c\r"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(white).translate(lower)
    holders = {}
    for n, text in rows:
        for line in (text or "").split("\n"):
            if n is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(n)
    goes = lambda n, line: n is not None and len(h := holders.get(key(line), {n})) > 1 and n != min(h)
    return [(n, "\n".join(line for line in (t or "").split("\n") if not goes(n, line))) for n, t in rows]


def test_line_dedup(documents, nothing):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = line_dedup.drop_repeated_lines(documents, carry=("key",)).collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in found), key=order) == sorted(plain_line_dedup(rows), key=order)
    assert {(r.n_lines, r.n_dropped) for r in found if r.doc_id == 5} == {(2, 1)}
    assert {r.carried.key for r in found if r.doc_id is not None} == {"k"}
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(documents, nothing):
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == documents.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id is not None}
    assert prints == {n: plain_fingerprint(t) for n, t in enumerate(TEXTS)}
    group = {n: n for n in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert simhash.near_duplicates(nothing).count() == 0


def test_codeword_keys_meet_for_every_pair_within_three_bits():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, n % 4, replace=False).astype(np.uint64)) if n % 4 else 0 for n in range(len(a))], np.uint64)
    row, home = simhash.codeword_keys(a)[:2]
    near_row, near = simhash.codeword_keys(a ^ flips)[2:]
    met = set(zip(row.tolist(), home.tolist())) & set(zip(near_row.tolist(), near.tolist()))
    assert {r for r, _ in met} == set(range(len(a)))


def test_digests_of_encoded_documents(spark, data_root):
    found = {r.doc_id: r for r in chunk_reuse.encoded_documents(spark, f"{data_root}/sf0.001").collect()}
    whole = tokenizer("byte_bpe_50k.json")
    for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect():
        ids = np.array(whole.encode(row.text or "", add_special_tokens=False).ids, "<u4")
        assert (found[row.doc_id].n_tokens, found[row.doc_id].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
