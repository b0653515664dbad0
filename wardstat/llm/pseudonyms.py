"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A value found and validated is permuted within all values of its format by a keyed Feistel
network. So the same value has the same pseudonym in every document, different values never
share one, and a card number still passes its check digit, a date is still a date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import secrets
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table

ROUNDS = 8
#: Longer texts are permuted by character, not as one number: half of one would outgrow the keyed hash.
LONG = 128
#: The session setting that holds the key.
KEY_SETTING = "spark.wardstat.pseudonymKey"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y")

PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-][\w.+-]{0,63}@[A-Za-z0-9](?:[A-Za-z0-9.-]{0,252}[A-Za-z0-9])?\.[A-Za-z]{2,}",
    "secret": r"(?i:(?<=token)|(?<=secret)|(?<=password)|(?<=key))\s?[=:]\s?[\"']?[0-9A-Za-z_-]{16,}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}([-/])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2\d{4})(?![\w/-]|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)",
}
PERSONAL = re.compile("|".join(f"(?P<{kind}>{re.sub(r'\\([12])', lambda m: f'(?P=mark{m[1]})', pattern.replace('([-/])', '(?P<mark1>[-/])').replace('([-/.])', '(?P<mark2>[-/.])'))})" for kind, pattern in PATTERNS.items()))
HINT = re.compile(r"[0-9@=:]")
#: Characters of an IBAN in each country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "GI IL IQ OM SO TL", 24: "AD AE CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def permute(value: int, size: int, key: bytes, format_name: str) -> int:
    """The place of `value` in a keyed permutation of the numbers below `size`.

    A Feistel network permutes the next larger square; values that leave the range walk on
    until they are back in it.
    """
    side = math.isqrt(max(size - 1, 0)) + 1

    def mixed(n: int, half: int) -> int:
        seed = f"{format_name}|{size}|{n}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(seed, key=key).digest(), "big")

    while True:
        left, right = divmod(value, side)
        for n in range(ROUNDS):
            left, right = right, (left + mixed(n, right)) % side
        value = left * side + right
        if value < size:
            return value


def permute_long(text: str, classes: list[str | None], key: bytes, format_name: str) -> str:
    """`text` permuted character by character within `classes`, in time that grows with its length.

    Each half in turn is moved on by a stream of numbers that follows from the other half, so every
    character depends on all others.
    """
    middle = len(text) // 2
    halves = [[(c.index(x) if c else x, c) for x, c in zip(text[a:b], classes[a:b])] for a, b in ((0, middle), (middle, len(text)))]
    for n in range(ROUNDS):
        moved, other = halves[n % 2], halves[1 - n % 2]
        seed = hashlib.blake2b("|".join([format_name, str(n), *(str(x) for x, _ in other)]).encode(), key=key).digest()
        stream = memoryview(hashlib.shake_256(seed).digest(4 * len(moved))).cast("I")
        halves[n % 2] = [((x + s) % len(c), c) if c else (x, c) for (x, c), s in zip(moved, stream)]
    return "".join(c[x] if c else x for half in halves for x, c in half)


def permute_text(text: str, key: bytes, format_name: str) -> str:
    """`text` with its ASCII digits and letters permuted together, each within its own class."""
    classes = [next((c for c in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if x in c), None) for x in text]
    if len(text) > LONG:
        return permute_long(text, classes, key, format_name)
    number = 0
    for x, c in zip(text, classes):
        number = number if c is None else number * len(c) + c.index(x)
    shape = "".join(x if c is None else c[0] for x, c in zip(text, classes))
    number = permute(number, math.prod(len(c) for c in classes if c), key, f"{format_name}|{shape}")
    out = []
    for x, c in zip(reversed(text), reversed(classes)):
        if c is not None:
            number, at = divmod(number, len(c))
            x = c[at]
        out.append(x)
    return "".join(reversed(out))


def refill(layout: str, digits: str) -> str:
    """`layout` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if x in string.digits else x for x in layout)


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after `digits`."""
    total = sum(sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute_text(digits[:-1], key, "card")
    return refill(value, body + luhn_digit(body))


def _iban_remainder(country: str, check: str, account: str) -> int:
    return int("".join(str(int(x, 36)) for x in account + country + check)) % 97


def _iban(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if _iban_remainder(country, check, account) != 1:
        return None
    account = permute_text(account, key, f"iban|{country}")
    left = iter(f"{country}{98 - _iban_remainder(country, '00', account):02d}{account}")
    return "".join(x if x == " " else next(left) for x in value)


def _ip(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _date(value: str, key: bytes) -> str | None:
    for form in DATE_FORMATS:
        try:
            day = dt.datetime.strptime(value, form).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
            return dt.date.fromordinal(new).strftime(form)
    return None


def _ssn(value: str, key: bytes) -> str | None:
    valid = lambda v: v[:3] not in ("000", "666") and v[0] != "9" and v[4:6] != "00" and v[7:] != "0000"
    if not valid(value):
        return None
    value = permute_text(value, key, "ssn")
    while not valid(value):
        value = permute_text(value, key, "ssn")
    return value


def _phone(value: str, key: bytes) -> str | None:
    if not 8 <= len(re.sub(r"\D", "", value)) <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=[ .(-])", value)
    start = country.end() if country else 0
    return value[:start] + permute_text(value[start:], key, f"phone|{value[:start]}")


def _email(value: str, key: bytes) -> str:
    name, _, host = value.rpartition("@")
    return f"{permute_text(name, key, f'email|{host.lower()}')}@{host}"


def _secret(value: str, key: bytes) -> str:
    start = re.match(r"\s?[=:]\s?[\"']?", value).end()
    body = value[start:]
    if re.fullmatch("[0-9a-f]+", body):
        if len(body) > LONG:
            return value[:start] + permute_long(body, ["0123456789abcdef"] * len(body), key, "hex")
        return value[:start] + f"{permute(int(body, 16), 16 ** len(body), key, 'hex'):0{len(body)}x}"
    return value[:start] + permute_text(body, key, "secret")


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "secret": _secret, "iban": _iban, "ip": _ip, "date": _date, "phone": _phone, "ssn": _ssn, "card": _card,
}


def _card_readings(value: str, whole: bool) -> Iterator[tuple[int, int]]:
    """Where a card number may stand in a run of digit groups: all of it if `whole`, then from each group on, longest first.

    Parts of a run have groups of at least 3 digits, as cards are written. Lists of small numbers
    would otherwise often hold a part whose check digit fits by chance.
    """
    if whole:
        yield 0, len(value)
    groups = [(g.start(), g.end()) for g in re.finditer(r"\d+", value)]
    for n, (start, _) in enumerate(groups):
        ends, digits = [], 0
        for a, b in groups[n:]:
            digits += b - a
            if b - a < 3:
                break
            if 13 <= digits <= 19:
                ends.append(b)
        yield from ((start, end) for end in reversed(ends))


def _iban_readings(value: str) -> Iterator[tuple[int, int]]:
    """Where an IBAN may end in a run of groups: at its country's length, else after any group, longest first."""
    places = [n for n, x in enumerate(value, 1) if x != " "]
    length = IBAN_LENGTHS.get(value[:2], len(places))
    if length <= len(places):
        yield 0, places[length - 1]
    yield from ((0, g.end()) for g in reversed(list(re.finditer(r"\w+", value))) if len(value[: g.end()].replace(" ", "")) >= 12)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with its personal values replaced, and the kind of each in order.

    Card numbers and IBANs may have other numbers or words beside them that look like further
    groups. If the longest reading fails its check, the shorter ones are tried.
    """
    kinds: list[str] = []
    if not HINT.search(text):
        return text, kinds

    out, done, at, failed = [], 0, 0, 0
    while found := PERSONAL.search(text, at):
        kind, value, first = next(k for k in PATTERNS if found[k] is not None), found[0], found.start()
        readings = [(0, len(value))]
        if kind == "card":
            readings = _card_readings(value, first >= failed)
        elif kind == "iban":
            readings = _iban_readings(value)
        for start, end in readings:
            new = REPLACE[kind](value[start:end], key)
            if new is not None:
                kinds.append(kind)
                out += [text[done : first + start], new]
                done = at = first + end
                break
        else:
            # Another value may begin at the next group.
            at, failed = first + len(value.split(" ")[0]), max(failed, found.end())
    return "".join(out) + text[done:], kinds


def pseudonymised_texts(documents: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, kinds) for each row of `documents` (doc_id, text): personal values replaced.

    Covers e-mail names, secrets after words like token or key, IBANs, IPv4 addresses, dates from
    1900 to 2099, phone numbers, US social security numbers and card numbers. Numbers that fail
    their check stay as they are, as do null texts. `kinds` names what was replaced, in order.
    Other columns are left out. Every row stands alone, so nothing is shuffled.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            done = [(None, []) if t is None else pseudonymise(t, key) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([t for t, _ in done], pa.string()), pa.array([k for _, k in done], pa.list_(pa.string()))],
                ["doc_id", "text", "kinds"],
            )

    return documents.select("doc_id", "text").mapInArrow(replace, "doc_id long, text string, kinds array<string>")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced.

    The key comes from the session's `spark.wardstat.pseudonymKey`. Without one each run draws
    its own, so pseudonyms then link the documents of one run only.
    """
    secret = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    found = pseudonymised_texts(read_table(spark, data_dir, "documents"), hashlib.sha256(secret.encode()).digest())
    return found.select("doc_id", "text", "kinds", F.size("kinds").alias("n_replaced"))
