"""Document fingerprints from the terms that are neither common nor rare.

The lexicon holds the terms that a chosen share of all documents contain. A
fingerprint has one hash of a document's sorted terms for the whole lexicon and
one for each of several random parts of it, from a half to one term in a thousand.
Equal texts agree in all of them; edited texts agree in those parts that the edit
did not touch, which are the small parts if a long text changed much. All steps are SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chillgrid.llm.common import let

#: Shares of all documents between which a term belongs to the lexicon. A lexicon has at most
#: (mean number of distinct terms in a document) / LEAST_SHARE terms, however many documents there are.
LEAST_SHARE, MOST_SHARE = 0.004, 0.25
#: The lexicon is halved at random HALVINGS times in a row, and this PARTS_EACH times over; each half is a part. One row
#: of halvings takes HALVINGS bits of a term's hash.
HALVINGS, PARTS_EACH = 10, 12
#: Texts are put in order in at most this many ranges of ids, of about ROWS_A_RANGE rows.
MOST_RANGES, ROWS_A_RANGE, KNOTS = 65_536, 1_000, 256


def terms_of(text: Column) -> Column:
    """Distinct lower-case words of a text."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


def lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> list[str]:
    """Terms whose share of documents lies in the band, counted over all of ``docs``."""
    n = docs.count()
    counts = docs.select(F.explode(terms_of(F.col(text_col))).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(2.0, least * n), most * n) & (F.col("term") != ""))
    return sorted(r[0] for r in band.select("term").collect())


def fingerprint(text: Column, terms: list[str]) -> Column:
    """Hashes of a text's terms as an array: all its terms, then each part of the lexicon (null without a term in it)."""
    part = lambda kept: F.when(F.size(kept) > 0, F.xxhash64(kept))
    a_hash = 64 // HALVINGS

    def halved(known: Column, bit: int, left: int) -> Column:
        half = F.filter(known, lambda h: F.shiftrightunsigned(h, bit).bitwiseAND(1) == 0)
        return let(half, lambda kept: F.concat(F.array(part(kept)), halved(kept, bit + 1, left - 1)) if left > 1 else F.array(part(kept)))

    def hashes(known: Column, parts: int) -> list[Column]:
        out = [halved(known, k * HALVINGS, HALVINGS) for k in range(min(parts, a_hash))]
        if parts > a_hash:
            again = F.array_sort(F.transform(known, lambda h: F.xxhash64(h)))
            out.append(let(again, lambda h: F.concat(*hashes(h, parts - a_hash))))
        return out

    def of(all_terms: Column) -> Column:
        inside = F.filter(all_terms, lambda t: t.isin(terms)) if terms else F.array().cast("array<string>")
        known = F.array_sort(F.transform(inside, lambda t: F.xxhash64(t)))
        return let(known, lambda h: F.concat(F.array(F.xxhash64(F.array_sort(all_terms))), *hashes(h, PARTS_EACH)))

    return let(terms_of(text), of)


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes that two fingerprints have in common, of those that either has."""
    count = lambda test: F.aggregate(F.zip_with(a, b, test), F.lit(0), lambda n, x: n + x.cast("int"))
    same = count(lambda x, y: F.coalesce(x == y, F.lit(False)))
    return same / count(lambda x, y: x.isNotNull() | y.isNotNull())


def as_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit(""))), "-")


def with_next(rows: DataFrame) -> DataFrame:
    """``rows`` (id, body, more) with column ``next``: the row after it by descending id, after the last the first.

    Null ids come last, and rows with the same id are in order of their text.
    Ids are cut into ranges with about as many rows each; the first row of every
    range is also sent to the range before it, so no task sees more than a range.
    """
    n, fractions = rows.count(), [i / KNOTS for i in range(KNOTS + 1)]
    knots = sorted(set(rows.agg(F.percentile_approx("id", fractions, 10_000)).first()[0] or [0]))
    knots = [float(k) for k in knots]
    width = max(1, min(MOST_RANGES, n // ROWS_A_RANGE) // len(knots))
    at = F.greatest(F.size(F.filter(F.lit(knots), lambda k: k <= F.col("id"))), F.lit(1))
    low, high = F.get(F.lit(knots), at - 1), F.coalesce(F.get(F.lit(knots), at), F.get(F.lit(knots), at - 1) + 1)
    place = F.floor(F.least(F.greatest((F.col("id") - low) / (high - low), F.lit(0.0)), F.lit(0.999999)) * width)
    ranged = rows.withColumn("range", F.coalesce(at * width + place, F.lit(-1)).cast("int"))
    firsts = sorted(ranged.groupBy("range").agg(F.max("id").alias("id")).collect(), reverse=True)  # MOST_RANGES at most
    to = [(r["range"], r["id"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    heads = F.broadcast(rows.sparkSession.createDataFrame(to, "at int, first long, before int"))
    joined = ranged.join(heads, (F.col("range") == F.col("at")) & F.col("id").eqNullSafe(F.col("first")), "left")
    own, copy = F.struct("range", F.lit(0).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(1).alias("copy"))
    sent = joined.withColumn("to", F.explode(F.when(F.col("at").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    in_order = Window.partitionBy("to.range").orderBy("to.copy", F.desc_nulls_last("id"), "body")
    following = F.lead(F.struct("body", "parts")).over(in_order)
    return sent.select("id", "body", "parts", "to", following.alias("next")).where(F.col("to.copy") == 0).drop("to")


def edit_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of the text with its second half taken from the next document.

    Null texts count as empty; repeated rows each get a result. Likeness is 0 to 1.
    """
    terms = lexicon(docs, text_col)
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = with_next(docs.select(F.col(id_col).alias("id"), body.alias("body"), fingerprint(body, terms).alias("parts")))
    half = F.floor(F.char_length("body") / 2).cast("int")
    edited = F.concat(F.substr("body", F.lit(1), F.char_length("body") - half), F.substr("next.body", F.lit(1), half))
    out = rows.select("id", F.char_length("body").cast("long").alias("n_chars"), "parts", F.col("next.parts").alias("next_parts"), edited.alias("edited"))
    out = out.withColumn("edited_parts", fingerprint(F.col("edited"), terms))
    return out.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"), likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next_parts")).alias("near_next"),
    )
