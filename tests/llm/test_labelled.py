"""Learned and keyed text operators on made-up documents."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm import mixing, pseudonyms, toxicity

KEY = b"a key made up for this test"


def made_up(count, seed):
    """Documents of random words; a third hold an invented slur, and each has a language of its own."""
    rng = np.random.default_rng(seed)
    stems = {"en": ["tharn", "ober", "wist"], "fr": ["quelou", "eauvi", "treon"]}
    rows = []
    for n in range(count):
        lang = "en" if n % 4 else "fr"
        words = [s + chr(97 + rng.integers(26)) for s in rng.choice(stems[lang], 40)]
        rows.append((n, " ".join(words + ["zorgblat"] * (n % 3 == 0)), lang, int(n % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([*made_up(400, 1), (None, None, None, None), (900, "", "en", None)], "doc_id long, text string, lang string, toxic int")


def test_chain_finds_held_out_toxic_texts(spark, documents):
    labels = documents.where("doc_id % 2 = 0").select("doc_id", F.lit(0).alias("poor"), "toxic")
    chain = toxicity.fit_chain(documents, labels, ["poor", "toxic"])
    chance = documents.select("doc_id", "toxic", toxicity.category_probabilities(spark, chain)[1].alias("p")).collect()
    assert len(chance) == 402
    assert all((r.p >= 0.5) == bool(r.toxic) for r in chance)
    nothing = toxicity.fit_chain(documents, labels.limit(0), ["poor", "toxic"])
    assert nothing.probabilities(["any", None]).tolist() == [[0, 0], [0, 0]]


def test_models_reach_the_driver_without_sample_or_look_up_tables(documents):
    labels = documents.where("doc_id % 2 = 0").select("doc_id", F.lit(0).alias("poor"), "toxic", F.col("lang").alias("domain"))
    chain = toxicity.fit_chain(documents, labels, ["poor", "toxic"])
    mix, _ = mixing.fit_mix(documents, labels, {"en": 0.5, "fr": 0.5})
    assert len(pickle.dumps(chain)) < 20_000 and len(pickle.dumps(mix.classifier)) < 40_000
    assert "column" not in vars(chain.models[1])


def test_mix_meets_its_targets(documents):
    labels = documents.where("doc_id % 2 = 0").select("doc_id", F.col("lang").alias("domain"))
    mix, measured = mixing.fit_mix(documents, labels, {"en": 0.5, "fr": 0.5})
    rows = measured.select("measured.*", mixing.document_rate(mix, F.col("measured.shares")).alias("rate")).collect()
    totals = sum(r.tokens * r.rate * np.array(r.shares) for r in rows)
    assert abs(totals[0] / totals.sum() - 0.5) < 0.005
    assert min(r.rate for r in rows) >= 1
    _, alone = mixing.fit_mix(documents.limit(0), labels.limit(0), {"en": 1.0})
    assert alone.count() == 0


def test_domains_miss_their_targets_by_a_ten_thousandth_at_most(documents):
    labels = documents.where("doc_id % 2 = 0").select("doc_id", F.col("lang").alias("domain"))
    for least_rate, english in ((1.0, 0.4), (0.0, 0.9), (0.5, 0.65)):
        mix, measured = mixing.fit_mix(documents, labels, {"en": english, "fr": 1 - english}, least_rate)
        rows = measured.select("measured.*", mixing.document_rate(mix, F.col("measured.shares")).alias("rate")).collect()
        totals = sum(r.tokens * r.rate * np.array(r.shares) for r in rows)
        assert abs(totals[0] / totals.sum() - english) < 1.1e-4


def test_pseudonyms_keep_formats_and_link_values():
    # Made-up personal data: numbers in reserved ranges or with valid check digits, and decoys.
    text = "card 4111 1111 1111 1111, born 1980-02-29, ann.lee@mail.example.com, 10.1.2.3, +1 (555) 010-1234, DE89370400440532013000"
    new, kinds = pseudonyms.pseudonymise(text, KEY)
    assert kinds == ["card", "date", "email", "ip", "phone", "iban"]
    assert pseudonyms.pseudonymise(text, KEY)[0] == new != text
    assert pseudonyms.pseudonymise(new, KEY)[1] == kinds
    decoys = "card 4111 1111 1111 1112, day 2021-02-30, 999.1.2.3, version 2.0, page 12"
    assert pseudonyms.pseudonymise(decoys, KEY) == (decoys, [])


@pytest.mark.parametrize("before, value, after, kind", [
    # Made-up personal data: well-known sample numbers beside other numbers and words.
    ("card ", "4111 1111 1111 1111", " 12/27", "card"),
    ("card ", "4111 1111 1111 1111", " 123", "card"),
    ("card ", "4111111111111111", " 123 ok", "card"),
    ("cards: 2 ", "4111-1111-1111-1111", "", "card"),
    ("99 88 77 ", "4111 1111 1111 1111", " 12", "card"),
    ("order AB12 ", "4111 1111 1111 1111", "", "card"),
    ("pay ", "ES9121000418450200051332", " EUR", "iban"),
    ("pay ", "BE68 5390 0754 7034", " BANK USD", "iban"),
    ("pay AB12 3456 7890 ", "DE89 3704 0044 0532 0130 00", " EUR", "iban"),
])
def test_numbers_are_found_beside_others(before, value, after, kind):
    alone = pseudonyms.pseudonymise(value, KEY)
    assert alone[1] == [kind] and alone[0] != value
    assert pseudonyms.pseudonymise(before + value + after, KEY) == (before + alone[0] + after, [kind])


def test_values_after_a_failed_number_are_found():
    # Made-up numbers: a reference that is no card number, then a date; and a plain list of numbers.
    new, kinds = pseudonyms.pseudonymise("ref 1234567890123 2020/01/02", KEY)
    assert kinds == ["date"] and new.startswith("ref 1234567890123 ")
    numbers = " ".join(map(str, range(1, 100)))
    assert len(pseudonyms.pseudonymise(numbers, KEY)[1]) <= 1


def test_secrets_of_letters_only():
    # A password made up for this test.
    new, kinds = pseudonyms.pseudonymise("password = correct-horse-battery-staple", KEY)
    assert kinds == ["secret"] and "correct" not in new


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(n, size, KEY, "t") for n in range(size)) == list(range(size))


def test_pseudonyms_of_a_table(documents):
    rows = pseudonyms.pseudonymised_texts(documents, KEY).collect()
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: r.text for r in documents.collect()}


def test_long_secrets_leave_nothing_unchanged():
    # Made-up secrets of letters and digits, and of hexadecimal digits.
    rng, key = np.random.default_rng(8), b"k" * 32
    for letters in ("0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        for length in (16, 60, 128, 129, 400, 1000, 8000, 100_000):
            secret = "".join(rng.choice(list(letters), length))
            new = pseudonyms._secret(f"= {secret}", key)[2:]
            same = "".join("x" if a == b else " " for a, b in zip(secret, new)).split()
            assert len(new) == length and max(map(len, same), default=0) <= 8
            assert new == pseudonyms._secret(f"= {secret}", key)[2:]
    changed = [pseudonyms._secret(f"={'a' * n}b{'a' * (300 - n)}", key) for n in range(300)]
    assert len(set(changed)) == 300
