"""License, secret and personal-data scans against plain-Python versions."""

import re

import pytest

from chillgrid.llm import license_scan, pii

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def rows_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def by_key(rows):
    return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r])


def plain_licenses(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    places, labels = [], set()
    for label, phrase in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words) - len(p) + 1) if words[i : i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return doc_id, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


#: Texts made up for the test, with the labels and the score that they give.
NOTICES = {
    "": ("", 0.0),
    "nothing of the kind here at all": ("", 0.0),
    license_scan.NOTICES["gpl"]: ("gpl", 1.0),
    f"so {license_scan.NOTICES['bsd']} and more": ("bsd", 1.0),
    " ".join(["permission is hereby granted free of charge"] * 3): ("", 5 / 18),
    " ".join(["this program is free software"] * 12): ("", 3 / 20),
    " and then some words ".join([license_scan.NOTICES["isc"]] * 3): ("isc", 1.0),
    "taken under the MIT License": ("mit", 1.0),
}


def test_labels_and_scores(spark):
    df = spark.createDataFrame([(t, t) for t in NOTICES], "doc_id string, text string")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in license_scan.scan_licenses(df).collect()}
    assert {t: (labels, pytest.approx(score)) for t, (labels, score) in NOTICES.items()} == got


def spans_text(spans, order):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=order))


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


#: Account numbers made up from public examples; the last has a wrong check digit.
ACCOUNTS = {
    "to AT61 1904 3002 3457 3201 EUR 50": (3, 27), "BE68 5390 0754 7034 ING": (0, 19), "ES9121000418450200051332 A1": (0, 24),
    "GB82 WEST 1234 5698 7654 32, bank": (0, 27), "NO93 8601 1117 947": (0, 18), "AT62 1904 3002 3457 3201": None,
}


def test_account_numbers_end_where_their_country_says(spark):
    df = spark.createDataFrame([(t, t) for t in ACCOUNTS], "doc_id string, text string")
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "iban"] for r in pii.find_pii(df).collect()}
    assert found == {t: [span] if span else [] for t, span in ACCOUNTS.items()}


#: Numbers made up for the test, as they stand side by side in a text and as they are masked.
SIDE_BY_SIDE = {
    "4111111111111111 5500000000000004": "[CARD] [CARD]",
    "41111111111111115500000000000004": "[CARD][CARD]",
    "4111 1111 1111 1111 5500 0000 0000 0004": "[CARD] [CARD]",
    "4111111111111112 5500000000000004 end": "4111111111111112 [CARD] end",
    "2024 4111-1111-1111-1111 123": "2024 [CARD] 123",
    "2025 4111 1111 1111 1111": "2025 [CARD]",
    "4111111111111111 190.137.223.204": "[CARD] [IP]",
    "+1 (826) 555-4081 190.137.223.204 on": "[PHONE] [IP] on",
    "+1 826 555 4081 4111 1111 1111 1111": "[PHONE] [CARD]",
    "+1 826 555 4081 4111111111111112": "[PHONE] 4111111111111112",
    "1234567890123456789012345 +12345678901234567": "1234567890123456789012345 +12345678901234567",
}


def test_numbers_side_by_side_are_masked(spark):
    rows = spark.createDataFrame([(t, t) for t in SIDE_BY_SIDE], "doc_id string, text string")
    assert {r["doc_id"]: r["text"] for r in pii.mask_pii(rows).collect()} == SIDE_BY_SIDE
