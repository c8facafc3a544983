"""License notices in texts, found by letting word runs vote for places.

Every run of three words that also stands in a template votes for the offset
between the two (a diagonal). A notice copied whole puts all its votes on one
diagonal; one with words added or left out spreads them over neighbouring
diagonals, which are merged. Votes join on the words themselves, so a hash
collision never counts. A merged span is verified: it counts how many different
places of the notice it holds, so repeating a fragment gains nothing, and it must
not be much longer than the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Opening sentences of common licenses, matched also when partly changed.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "cc-by": "this work is licensed under a creative commons attribution",
}
#: A notice counts when this share of its word runs is found within one merged span.
LEAST_COVERAGE = 0.6
#: Diagonals this close, with votes at most this many words apart, are one span.
GAP = 8
#: A merged span counts as one notice when it is less than this many times as long; else its best diagonal counts.
LONGEST = 2
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "K"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and everything outside ASCII."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("ß"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def _run_at(words: Column, i: Column) -> list[Column]:
    return [F.get(words, i + j) for j in range(RUN)]


def _starts(words: Column) -> Column:
    none = F.array().cast("array<int>")
    return F.when(F.size(words) >= RUN, F.sequence(F.lit(0), F.size(words) - RUN)).otherwise(none)


def template_runs(spark: SparkSession) -> DataFrame:
    """One row per run of words of each template: label, phrase or notice, place, number of runs."""
    rows = [(k, label, k < len(PHRASES), text.split()) for k, (label, text) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    templates = spark.createDataFrame(rows, "template int, label string, is_phrase boolean, words array<string>")
    return templates.select(
        "template", "label", "is_phrase", (F.size("words") - RUN + 1).alias("n_runs"), "words", F.explode(_starts(F.col("words"))).alias("place")
    ).select("template", "label", "is_phrase", "n_runs", "place", F.xxhash64(*_run_at(F.col("words"), F.col("place"))).alias("run_hash"),
             F.slice("words", F.col("place") + 1, RUN).alias("run"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its license labels.

    Columns: the id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest such place, null without one), base_labels,
    labels (phrases and notices; sorted, comma-joined, empty without any) and
    score (1 for a phrase, else the best coverage of a notice, 0 to 1; 0 for a
    text without any run of a notice). Null texts count as empty; repeated rows
    each get their result; an empty table gives an empty result.
    """
    runs = template_runs(docs.sparkSession)
    hashes = [r[0] for r in runs.select("run_hash").distinct().collect()]  # as many as the templates have runs
    words = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    known = F.filter(_starts(F.col("words")), lambda i: F.xxhash64(*_run_at(F.col("words"), i)).isin(hashes))
    found = F.transform(known, lambda i: F.struct(i.alias("pos"), F.slice("words", i + 1, RUN).alias("run")))
    votes = (
        words.select("row_no", "id", F.size("words").cast("long").alias("n_words"), found.alias("found"))
        .select("row_no", "id", "n_words", F.explode_outer("found").alias("hit"))
        .select("row_no", "id", "n_words", "hit.pos", F.xxhash64("hit.run").alias("key"), "hit.run")
        .repartition("row_no")
    )
    places = F.broadcast(runs.select(F.xxhash64("run").alias("key"), "run", "template", "label", "is_phrase", "n_runs", "place"))
    of = ["row_no", "id", "n_words", "template"]
    diagonals = (
        votes.join(places, ["key", "run"], "left")
        .groupBy(*of, "label", "is_phrase", "n_runs", (F.col("pos") - F.col("place")).alias("diagonal"))
        .agg(
            F.count("place").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"),
            F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"),  # a bit for each place; no template has 64
        )
    )
    by_place = Window.partitionBy(*of).orderBy("first", "diagonal")
    apart = (F.col("first") > F.lag("last").over(by_place) + GAP) | (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place)) > GAP)
    spans = diagonals.withColumn("new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("new").over(by_place))
    whole = F.col("is_phrase") & (F.col("votes") == F.col("n_runs"))
    merged = spans.groupBy(*of, "label", "is_phrase", "n_runs", "span").agg(
        F.bit_count(F.bit_or("places")).alias("places"), F.max(F.bit_count("places")).alias("on_one"),
        (F.max("last") - F.min("first")).alias("length"), F.count_if(whole).alias("phrases"),
        F.min(F.when(whole, F.col("diagonal"))).alias("first"), F.max(F.when(whole, F.col("diagonal"))).alias("last"),
    )
    held = F.when(F.col("length") < LONGEST * F.col("n_runs"), F.col("places")).otherwise(F.col("on_one"))
    coverage = F.when(F.col("is_phrase"), (F.col("phrases") > 0).cast("double")).otherwise(held / F.col("n_runs"))
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return merged.withColumn("coverage", F.coalesce(coverage, F.lit(0.0))).groupBy("row_no", "id", "n_words").agg(
        F.sum("phrases").alias("n_base"), F.min("first").cast("long").alias("first_word"), F.max("last").cast("long").alias("last_word"),
        joined(F.when(F.col("phrases") > 0, F.col("label"))).alias("base_labels"),
        joined(F.when(F.col("coverage") >= LEAST_COVERAGE, F.col("label"))).alias("labels"), F.max("coverage").alias("score"),
    ).withColumnRenamed("id", id_col).drop("row_no")
