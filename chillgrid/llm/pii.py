"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set a score.

Everything is a SQL expression over one row, so there is no shuffle and no
Python on the executors. Patterns start only where a run of their characters
starts (or where the last match ended) and never back off, so long runs of
digits or letters cost no more than their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillgrid.llm.common import let
from chillgrid.llm.spans import SPAN, find_spans, labelled, listed

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
#: Length of an international bank account number by country, as registered. Without it the next word would be taken in.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:%s)(?![A-Za-z0-9])" % "|".join(
        r"(?:%s)[0-9]{2}(?: ?[A-Z0-9]){%d}" % (countries.replace(" ", "|"), length - 4) for length, countries in IBAN_LENGTHS.items()
    ),
}
#: A text without a match of these cannot hold the kind.
HINTS = {"email": "@", "phone": "+"}
#: Words that make a kind likelier when they stand within CONTEXT characters before a span.
CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server",
    "card": "card|visa|credit|pay",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank",
}
CONTEXT = 40
#: Score of a span confirmed by its pattern, by a checksum, and what a context word adds.
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE = 0.6, 0.8, 0.2
#: Card numbers inside a longer run of digits: unbroken, in groups of four (with a last short group, from the
#: first group on, up to the last group), and several of 16 digits without anything between them.
FOURS = r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
CARDS_WITHIN = (
    r"(?<![0-9])[0-9]{16,19}(?![0-9])",
    FOURS + r"\1[0-9]{1,3}(?![0-9])",
    FOURS + r"(?![0-9])",
    FOURS + r"(?![ -]?[0-9])",
    r"(?<![0-9])(?=(?:[0-9]{16})++(?![0-9]))[0-9]{16}|\G(?<=[0-9]{16})[0-9]{16}",
)
#: The start of a phone match with so many digits, up to a space or hyphen; and a card number that follows it.
PHONE_START = r"^\+(?:[^0-9]*[0-9]){%d}(?=[).]*[ -])"
CARD_NEXT = r"^[ -]*(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    value = lambda c, i: (F.ascii(c) - 48) * (1 + i % 2)
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, v: a + F.when(v > 9, v - 9).otherwise(v)
    ) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97."""
    moved = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))
    step = lambda a, c: F.when(c >= "A", (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


CONFIRM = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(OCTETS),
    "card": lambda hit: let(_digits(hit), lambda d: F.char_length(d).between(16, 19) & luhn_valid(d)),
    "phone": lambda hit: F.char_length(_digits(hit)).between(8, 15),
    "iban": lambda hit: mod97_valid(F.replace(hit, F.lit(" "), F.lit(""))),
}


def _confirmed(text: Column, kind: str) -> Column:
    spans = F.filter(find_spans(text, PATTERNS[kind]), lambda s: CONFIRM[kind](s["hit"]))
    if kind in HINTS:
        spans = F.when(F.contains(text, F.lit(HINTS[kind])), spans).otherwise(F.array().cast(SPAN))
    return spans


def _score(text: Column, s: Column) -> Column:
    start = F.greatest(s["start"] - CONTEXT, F.lit(0))
    before = F.lower(text.substr((start + 1).cast("int"), (s["start"] - start).cast("int")))
    near = F.lit(False)
    for kind, words in CONTEXT_WORDS.items():
        near = near | ((s["kind"] == kind) & before.rlike(rf"\b({words})"))
    base = F.when(s["kind"].isin("card", "iban"), CHECKSUM_SCORE).otherwise(PATTERN_SCORE)
    return F.round(base + F.when(near, CONTEXT_SCORE).otherwise(0.0), 2)


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (kind, start, end, score).

    Spans are listed by kind, then start. Spans of different kinds may overlap.
    A null or empty text has none; repeated rows each get their own result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*(labelled(_confirmed(text, kind), kind, i) for i, kind in enumerate(KINDS)))
    scored = F.transform("found", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _score(F.col("body"), s).alias("score")
    ))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"), found.alias("found"))
    return rows.select(F.col("id").alias(id_col), scored.alias("spans"))


def pii_report(docs: DataFrame) -> DataFrame:
    """Counts of the four basic kinds per document, a digest of their spans, all spans and the highest score."""
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return find_pii(docs).select(
        "doc_id", *counts, F.sha2(listed(of(*KINDS[:4])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every confirmed span of ``text_col`` replaced by its kind, such as ``[EMAIL]``.

    Kinds are replaced one after another, phone numbers before the addresses
    that can lie inside them. A run of digits that fails as a whole is searched
    again for the card or phone numbers in it, since numbers side by side match
    as one. A null text stays null.
    """
    text = F.col(text_col)
    for kind in ("email", "phone", "card", "ip", "iban"):
        text = let(text, lambda t: _replaced(t, PATTERNS[kind], kind, WITHIN.get(kind, lambda hit: hit)))
    return docs.withColumn(text_col, text)


def _replaced(text: Column, pattern: str, kind: str, failed: Callable[[Column], Column] = lambda hit: hit) -> Column:
    """``text`` with the name of ``kind`` for each confirmed match of ``pattern`` and ``failed`` of each other match."""

    def rebuilt(hits: Column) -> Column:
        shown = F.transform(hits, lambda h: F.when(CONFIRM[kind](h), F.lit(f"[{kind.upper()}]")).otherwise(failed(h)))
        pieces = F.zip_with(F.split(text, pattern, -1), shown, lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit(""))))
        return F.when(F.size(hits) > 0, F.array_join(pieces, "")).otherwise(text)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), rebuilt)


def _cards_within(hit: Column) -> Column:
    """A failed run of digits with the card numbers in it replaced."""
    text = hit
    for pattern in CARDS_WITHIN:
        text = let(text, lambda t: _replaced(t, pattern, "card"))
    return F.when(F.char_length(hit) > 16, text).otherwise(hit)


def _phone_within(hit: Column) -> Column:
    """A failed phone match with the number at its start replaced.

    The number ends where a card number begins, or else takes in as many groups of digits as a phone number can have.
    """
    starts = F.array(*(F.regexp_extract(hit, PHONE_START % n, 0) for n in range(15, 7, -1)))
    rest = lambda start: F.substr(hit, F.char_length(start) + 1)
    before_card = lambda start: CONFIRM["card"](F.regexp_extract(rest(start), CARD_NEXT, 0))

    def cut(found: Column) -> Column:
        start = F.coalesce(F.get(F.filter(found, before_card), F.lit(0)), F.get(found, F.lit(0)))
        return let(start, lambda s: F.coalesce(F.concat(F.lit("[PHONE]"), rest(s)), hit))

    return F.when(F.char_length(hit) > 16, let(F.filter(starts, lambda s: s != ""), cut)).otherwise(hit)


WITHIN = {"card": _cards_within, "phone": _phone_within}
