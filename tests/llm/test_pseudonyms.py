"""Pseudonyms keep formats and links. All personal data here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from quotelake.llm.pseudonyms import _bank_remainder, luhn_valid, permute, pseudonymize, replace_personal_data

KEY = b"test key"


def test_permutation_of_small_ranges():
    for size in (1, 2, 3, 10, 97, 1000):
        assert sorted(permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


def test_formats_stay_valid():
    cases = {
        "card 4111 1111 1111 1111.": r"card \d{4} \d{4} \d{4} \d{4}\.",
        "n 9807915762804490, 1": r"n \d{16}, 1",
        "call +1 (017) 555-7713!": r"call \+1 \(\d{3}\) \d{3}-\d{4}!",
        "at 97.51.17.173 now": r"at (\d{1,3}\.){3}\d{1,3} now",
        "born 1984-02-29 or 29.02.1984": r"born \d{4}-\d\d-\d\d or \d\d\.\d\d\.\d{4}",
        "id 123-45-6789": r"id \d{3}-\d\d-\d{4}",
        "DE89370400440532013000": r"DE\d{20}",
        "und.34@mail7.example.com": r"[a-z]{12}@[a-z]{12}\.example",
    }
    for text, pattern in cases.items():
        new, counts = pseudonymize(text, KEY)
        assert re.fullmatch(pattern, new) and new != text and sum(counts.values()) == 1 + (" or " in text), (text, new)
    card = pseudonymize("4111111111111111", KEY)[0]
    assert luhn_valid(card) and not luhn_valid(pseudonymize("9807915762804490", KEY)[0])
    assert _bank_remainder(pseudonymize("DE89370400440532013000", KEY)[0]) == 1


def test_phone_numbers_end_before_the_next_number():
    phones = ["+1 (826) 555-4081", "+1 826.555.4081", "+18265554081", "+44 (0)20 7946 0958", "+44 (020) 7946 0958", "+33 1 23 45 67 89",
              "+49 30 12345678", "+64 9 123 4567"]
    others = {"190.137.223.204": "network", "37.92.178.161": "network", "2024-01-05": "date", "12.03.2024": "date", "123-45-6789": "social",
              "4111 1111 1111 1111": "account", "2024": None, "1999.": None}
    for phone in phones:
        alone = pseudonymize(phone, KEY)[0]
        for other, kind in others.items():
            new, counts = pseudonymize(f"{phone} {other}", KEY)
            assert new == f"{alone} {pseudonymize(other, KEY)[0]}", (phone, other, new)
            assert {k: n for k, n in counts.items() if n} == {"phone": 1} | ({kind: 1} if kind else {})
    assert pseudonymize("+1 (826) 555-4081 12 times", KEY)[0].endswith(" 12 times")


def test_phone_numbers_have_one_pseudonym_in_all_spellings():
    for code, spellings in {
        "49": ["+49 170 1234567", "+491701234567", "+49 (0)170 1234567", "+49-170-1234567", "+49 170 123 45 67"],
        "1": ["+1 (826) 555-4081", "+18265554081", "+1 826 555 4081", "(826) 555-4081", "826-555-4081", "826.555.4081"],
        "353": ["+353 1 234 5678", "+35312345678", "+353 (01) 234 5678"],
        "998": ["+998 90 123 45 67", "+998901234567"],
    }.items():
        numbers = set()
        for spelling in spellings:
            new = "".join(c for c in pseudonymize(spelling, KEY)[0] if c.isdigit())
            numbers.add(new.removeprefix(code if "+" in spelling else "").removeprefix("0"))
        assert len(numbers) == 1, numbers
    seen = {pseudonymize(f"+49 170 {n:07d}", KEY)[0] for n in range(3000)}
    assert len(seen) == 3000


def test_dates_have_one_pseudonym_in_all_formats():
    new_days = set()
    for i in range(500):
        day = dt.date(2019, 12, 30) + dt.timedelta(days=i)
        formats = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"] + ["%m/%d/%Y"] * (day.day > 12)
        new = {dt.datetime.strptime(pseudonymize(day.strftime(f), KEY)[0], f).date() for f in formats}
        assert len(new) == 1, (day, new)
        new_days |= new
    assert len(new_days) == 500


def test_bank_accounts_end_before_the_next_word():
    accounts = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00",
                "BE68539007547034"]
    for account in accounts:
        alone, counts = pseudonymize(account, KEY)
        assert alone != account and counts["bank"] == 1 and _bank_remainder(alone.replace(" ", "")) == 1
        for word in ("BIC", "BIC KREDBEBB", "EUR 1000", "2024", "A", "SWIFT"):
            assert pseudonymize(f"{account} {word}", KEY)[0] == f"{alone} {word}"
        assert pseudonymize(f"REF AB12 CODE NEXT {account}", KEY)[0] == f"REF AB12 CODE NEXT {alone}"
        assert pseudonymize(f"{account} 4111 1111 1111 1111", KEY)[0] == f"{alone} {pseudonymize('4111 1111 1111 1111', KEY)[0]}"


def test_other_text_stays():
    text = "version 3.0, 999.1.1.1, 2024-13-45, 31.31.2020, item 12345, DE00370400440532013000, deadbeef1234567890123 é@ @b\n"
    assert pseudonymize(text, KEY) == (text, dict.fromkeys(pseudonymize("", KEY)[1], 0))


def test_equal_values_stay_linked(spark):
    rows = [(1, "a 4111111111111111 b"), (2, "x@y.com 4111111111111111"), (3, "X@Y.com"), (4, None), (5, ""), (6, "7" * 100000 + " 1.2.3.4 " * 9)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, replaced string").repartition(3)
    out = replace_personal_data(docs, KEY)
    assert out.columns == docs.columns
    found = {r.doc_id: r for r in out.collect()}
    assert found[1].text.split()[1] == found[2].text.split()[1] and found[2].text.split()[0] == found[3].text
    assert (found[4].text, found[5].text, found[6].replaced) == (None, "", {"network": 9})
    assert replace_personal_data(docs.limit(0), KEY).count() == 0
