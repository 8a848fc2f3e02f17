"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is permuted within its own format by a Feistel network under a secret
key: card numbers become other valid card numbers, dates other dates.  Equal
values get equal pseudonyms in every document, different values different ones,
so records stay linked without a table of replacements.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns

ROUNDS = 10
FIRST_DAY, DAYS = dt.date(1900, 1, 1), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days

ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}")
NUMBER = re.compile(r"""(?<![\w+])(?:
    (?P<date>\d{4}-\d\d-\d\d|\d\d?(?P<s>[./])\d\d?(?P=s)\d{4})
  | (?P<network>(?:\d{1,3}\.){3}\d{1,3})
  | (?P<social>\d{3}-\d\d-\d{4})
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\)[ ]?\d{3}[ -]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})
  | (?P<account>\d{4}(?P<g>[ -])\d{4}(?P=g)\d{4}(?P=g)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}|\d{12,19})
  | (?P<bank>[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
)(?!\w)""", re.X)
KINDS = ["address", "date", "network", "social", "phone", "account", "bank"]
# Most digits that a person's phone number has after the country code, without a leading zero.
PHONE_DIGITS = {
    "1": 10, "7": 10, "20": 10, "27": 9, "30": 10, "31": 9, "32": 9, "33": 9, "34": 9, "36": 9, "40": 9, "41": 9, "44": 10,
    "45": 8, "47": 8, "48": 9, "51": 9, "52": 11, "54": 11, "55": 11, "56": 9, "57": 10, "58": 10, "60": 10, "61": 9, "64": 10,
    "65": 8, "66": 9, "81": 10, "82": 10, "84": 10, "86": 11, "90": 10, "91": 10, "351": 9, "353": 9, "380": 9, "420": 9, "421": 9,
}
# Country codes of two digits; 1 and 7 stand alone, all others have three.
TWO_DIGIT_CODES = set("""20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66
                      81 82 84 86 90 91 92 93 94 95 98""".split())
# Length of international bank account numbers by country.
BANK_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
LEAST_BANK = min(BANK_LENGTHS.values())
# Digits of any international phone number, with the country code.
LEAST_PHONE, MOST_PHONE = 7, 15


def permute(value: int, size: int, key: bytes, format_name: str) -> int:
    """A keyed permutation of range(size), by a Feistel network that walks on while it lands outside."""
    left_size = math.isqrt(size - 1) + 1 if size > 1 else 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in range(ROUNDS):
            # The halves are changed in turn, each by an amount that depends on the other.
            source = right if turn % 2 == 0 else left
            mixed = hashlib.blake2b(f"{format_name}:{size}:{turn}:{source}".encode(), key=key, digest_size=16).digest()
            amount = int.from_bytes(mixed, "big")
            if turn % 2 == 0:
                left = (left + amount) % left_size
            else:
                right = (right + amount) % right_size
        value = left * right_size + right
        if value < size:
            return value


def luhn_valid(digits: str) -> bool:
    """True if the last digit is the check digit of the others (the rule of card numbers)."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _digits(value: str, key: bytes, kind: str) -> str:
    return str(permute(int(value), 10 ** len(value), key, kind)).zfill(len(value))


def _account(digits: str, key: bytes) -> str:
    if luhn_valid(digits):
        body = _digits(digits[:-1], key, "card")
        return next(body + str(d) for d in range(10) if luhn_valid(body + str(d)))
    while luhn_valid(digits := _digits(digits, key, "account")):
        pass
    return digits


def _refill(value: str, digits: str) -> str:
    """``value`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in value)


def _date(value: str, key: bytes) -> str | None:
    """Day first where that is a date, else month first.

    Days up to the twelfth stay such and later ones stay later, so a pseudonym
    is read the same way as its date, and has one value in all formats.
    """
    parts = re.split(r"[./-]", value)
    for order in [(0, 1, 2)] if "-" in value else [(2, 1, 0), (2, 0, 1)]:
        try:
            day = dt.date(*(int(parts[i]) for i in order))
            break
        except ValueError:
            pass
    else:
        return None
    if not 0 <= (at := (day - FIRST_DAY).days) < DAYS:
        return None
    late = day.day > 12
    while True:
        at = permute(at, DAYS, key, "date")
        day = FIRST_DAY + dt.timedelta(days=at)
        if (day.day > 12) == late:
            break
    new = dict(zip(order, (f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}")))
    separators = re.findall(r"[./-]", value)
    return new[0] + separators[0] + new[1] + separators[1] + new[2]


def _network(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "network").to_bytes(4, "big")))


def _bank_remainder(value: str) -> int:
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def _bank_length(value: str) -> int:
    """Length of the account number alone, where words follow it: of its country's length, else the longest; 0 if none is valid."""
    def valid(end: int) -> bool:
        plain = value[:end].replace(" ", "")
        return _bank_remainder(plain) == 1 and any(c.isdigit() for c in plain[4:])

    def letters(end: int) -> int:
        return end - value.count(" ", 0, end)

    words = [m.end() for m in re.finditer("[^ ]+", value)]
    ends = [end for end in words if letters(end) >= LEAST_BANK or end == len(value)]
    return next(filter(valid, sorted(ends, key=lambda end: (letters(end) != BANK_LENGTHS.get(value[:2]), -end))), 0)


def _bank(value: str, key: bytes) -> str:
    """An international account number with correct check digits; letters stay, digits are permuted."""
    plain = value.replace(" ", "")
    digits = "".join(c for c in plain[4:] if c.isdigit())
    body = _refill(plain[4:], _digits(digits, key, "bank"))
    check = 98 - _bank_remainder(plain[:2] + "00" + body)
    rest = iter(f"{plain[:2]}{check:02d}{body}")
    return "".join(c if c == " " else next(rest) for c in value)


def _country_code(digits: str) -> str:
    return digits[:1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3]


def _phone_length(match: re.Match) -> int:
    """Length of the phone number alone, where the match runs on into a number that follows it."""
    value = match[0]
    if value[0] != "+":
        return len(value)
    groups = [g.span() for g in re.finditer(r"\d+", value)]
    digits = "".join(value[a:b] for a, b in groups)
    code = _country_code(digits)
    most = PHONE_DIGITS.get(code, MOST_PHONE - len(code))
    length, sizes, count = len(value), [], 0
    for a, b in groups:
        if count >= LEAST_PHONE and value[a - 1] == " " and NUMBER.match(match.string, match.start() + a):
            length = a - 1
        count += b - a
        sizes.append((b, count))
    trunk = digits[len(code):].startswith("0")
    fitting = [end for end, count in sizes if end <= length and LEAST_PHONE <= count <= len(code) + trunk + most]
    return max(fitting, default=length)


def _phone(value: str, key: bytes) -> str:
    """The country code and a zero dialled before the area code stay, so a number has one pseudonym however it is written.

    Numbers without a country code are those of North America.
    """
    digits = "".join(c for c in value if c.isdigit())
    code = _country_code(digits) if value[0] == "+" else ""
    zero = "0" if digits.startswith("0", len(code)) else ""
    number, kind = digits[len(code + zero):], f"phone {code or 1}"
    if number.startswith("0"):
        return _refill(value, code + zero + _digits(number, key, kind))
    # A number that starts with another digit than zero keeps doing so, or its pseudonym would read as a number with a zero dialled first.
    least = 10 ** (len(number) - 1)
    return _refill(value, code + zero + str(least + permute(int(number) - least, 9 * least, key, kind)))


def _address(value: str, key: bytes) -> str:
    """Letters have no fixed range, so name and domain get keyed names of their own; case is ignored."""
    def name(part: str) -> str:
        number = int.from_bytes(hashlib.blake2b(part.lower().encode("utf-8", "replace"), key=key, digest_size=8).digest(), "big")
        return "".join(chr(97 + number // 26 ** i % 26) for i in range(12))

    domain = value.rpartition("@")[2]
    return f"{name(value)}@{name(domain)}.example"


def pseudonymize(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with every personal value replaced, and the number of replacements by kind."""
    counts = dict.fromkeys(KINDS, 0)

    def number(kind: str, value: str) -> str:
        if kind == "account":
            new = _refill(value, _account("".join(c for c in value if c.isdigit()), key))
        elif kind == "social":
            new = _refill(value, _digits(value.replace("-", ""), key, "social"))
        else:
            new = {"date": _date, "network": _network, "phone": _phone, "bank": _bank}[kind](value, key)
        counts[kind] += new is not None
        return value if new is None else new

    def numbers(text: str) -> str:
        pieces, at = [], 0
        while match := NUMBER.search(text, at):
            kind = next(k for k in KINDS[1:] if match[k])
            length = _phone_length(match) if kind == "phone" else _bank_length(match[0]) if kind == "bank" else len(match[0])
            if length:
                value = match[0][:length]
                new = number(kind, value)
            else:
                # No account number starts here, but a number may start at the next word.
                new = value = match[0].partition(" ")[0]
            pieces += [text[at:match.start()], new]
            at = match.start() + len(value)
        return "".join([*pieces, text[at:]])

    def address(match: re.Match) -> str:
        counts["address"] += 1
        return _address(match[0], key)

    # Numbers are looked for between addresses only.
    pieces, at = [], 0
    for match in ADDRESS.finditer(text) if "@" in text else ():
        pieces += [numbers(text[at:match.start()]), address(match)]
        at = match.end()
    return "".join([*pieces, numbers(text[at:])]), counts


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text", counts: str = "replaced") -> DataFrame:
    """Replace personal values in ``text`` and add the map ``counts`` from kind to number of replacements.

    Found are mail addresses, dates from 1900 to 2099, IPv4 addresses, social
    security, phone, card and account numbers, and international bank account
    numbers with correct check digits.  Null and empty texts stay as they are.
    """
    def compute(texts):
        done = [pseudonymize(t.decode("utf-8", "replace"), key) if t is not None else (None, {}) for t in texts]
        return (pa.array([t for t, _ in done], pa.string()),
                pa.array([[(k, n) for k, n in c.items() if n] for _, c in done], pa.map_(pa.string(), pa.int64())))

    fields = [T.StructField(text, T.StringType()), T.StructField(counts, T.MapType(T.StringType(), T.LongType()))]
    columns = [c for c in docs.columns if c.lower() != counts.lower()]
    return add_text_columns(docs, [text], fields, compute).select(*columns, counts)
