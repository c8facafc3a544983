"""Passages that repeat across or within texts, found behind a count-min prefilter.

A passage is a window of consecutive words. Counting every window exactly would
move several times the corpus between machines, and most windows occur once. So
the first pass counts less: each window stands for the half-length run of words
in it with the smallest hash, which neighbouring windows mostly share. Every
task sums such runs into a sketch of its own, and Spark merges the sketches cell
by cell. Equal windows choose equal runs, so a cell counts at least as much as
each of its windows: the estimate can be too high, never too low.

The second pass groups exactly those windows whose cell has been counted twice.
The sketch has a cell for every hash that occurs, so it grows with the corpus
instead of filling up, and no machine ever needs all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chillgrid.llm.bpe import slices
from chillgrid.llm.common import work_folder, written
from chillgrid.llm.jaccard_join import M1, M2, mix

KEY = ["id", "text_key"]
NO_ID = (1 << 63) - 1


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the number of the text that each belongs to."""
    hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in map(bytes.split, texts)]
    return np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by joining runs of 1, 2, 4 ... words."""
    part, span, whole, done = words, 1, None, 0
    while True:
        if size & span:
            whole = part if whole is None else mix(whole[: len(part) - done] * M2 + part[done:])
            done += span
        if done == size:
            return whole
        part = mix(part[:-span] * M1 + part[span:])
        span *= 2


def sliding(best: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (a minimum or maximum) of every ``size`` neighbouring values."""
    span = 1
    while 2 * span <= size:
        values, span = best(values[:-span], values[span:]), 2 * span
    return best(values[: len(values) - (size - span)], values[size - span :])


class Windows:
    """All windows of ``size`` words of some texts: hashes of their first and last half, their cell and their text."""

    def __init__(self, texts: list[bytes], size: int):
        words, text = word_hashes(texts)
        self.half = (size + 1) // 2  # both halves together cover every word
        self.any = len(words) >= size
        if not self.any:
            return
        self.runs, self.text = run_hashes(words, self.half), text
        n = len(words) - size + 1
        self.whole = text[:n] == text[size - 1 :]  # windows that lie in one text
        self.first, self.last = self.runs[:n], self.runs[size - self.half :]
        self.reach = size - self.half + 1  # runs of a window
        self.cell = sliding(np.minimum, self.runs, self.reach)

    def marks(self) -> np.ndarray:
        """Places of the runs that are the smallest of some window."""
        edge = np.zeros(self.reach - 1, np.uint64)
        chosen = np.concatenate([edge, np.where(self.whole, self.cell, 0).astype(np.uint64), edge])
        return np.flatnonzero(sliding(np.maximum, chosen, self.reach) == self.runs)


def find_marks(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Windows(batch["text"].to_pylist(), size)
            if found.any:
                at = found.marks()
                rows = pa.array(found.text[at])
                yield pa.RecordBatch.from_arrays([*(batch[k].take(rows) for k in KEY), pa.array(found.runs[at].view(np.int64))], [*KEY, "cell"])

    return run


def find_repeats(size: int):
    """Windows whose cell is in ``cells``. Of equal windows seen together all but the first are marked as ``later``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Windows(batch["text"].to_pylist(), size)
            if not found.any:
                continue
            cells = np.unique(np.concatenate([np.zeros(0, np.int64), *(c.values.to_numpy() for c in batch["cells"])])).view(np.uint64)
            cells.sort()
            place = np.minimum(np.searchsorted(cells, found.cell), len(cells) - 1)
            at = np.flatnonzero((cells[place] == found.cell) & found.whole)
            text = found.text[at]
            start = at - np.searchsorted(found.text, text)
            ids, keys = (batch[k].to_numpy()[text] for k in KEY)
            order = np.lexsort([start, keys, ids, found.last[at], found.first[at]])
            first, last = found.first[at][order], found.last[at][order]
            same = np.zeros(len(order), bool)
            same[1:] = (first[1:] == first[:-1]) & (last[1:] == last[:-1])
            lead = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
            later = same & ((ids[order] != ids[lead]) | (keys[order] != keys[lead]) | (start[order] != start[lead]))
            flags = np.empty(len(order), bool)
            flags[order] = later
            columns = [ids, keys, start, found.first[at].view(np.int64), found.last[at].view(np.int64), flags]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEY, "start", "first", "last", "later"])

    return run


def cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, n_words, n_removed = [], [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"], strict=True):
                words = text.split()
                gone = 0
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
                    stays = np.cumsum(edges)[:-1] == 0
                    gone = len(words) - int(stays.sum())
                    kept.append(b" ".join([w for w, s in zip(words, stays.tolist(), strict=True) if s]))
                else:
                    kept.append(b" ".join(words))
                n_words.append(len(words))
                n_removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_words", "n_removed", "kept"],
            )

    return run


def without_repeated_passages(docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words of passages that already stand earlier.

    A passage is any ``size`` consecutive words; words are runs without white
    space of ASCII. Earlier means in a text with a smaller id, or further ahead
    in the same text. All passages are judged on the texts as given. Returns one
    row per input row: the id, n_words, n_removed and ``kept``, the remaining
    words joined by one space.

    Ids are whole numbers; null ids come after all others. A null text counts as
    empty. Texts that share an id are ordered by a hash of the text. Rows equal
    in id and text count as one text and get the same result. An empty table
    gives an empty result. Passages are told apart by 128 bits of hashes.
    """
    folder = work_folder(docs, "substring_dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text")
    )
    marks = written(texts.mapInArrow(find_marks(size), "id long, text_key long, cell long"), f"{folder}/marks")
    sketch = written(marks.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell"), f"{folder}/sketch")
    hits = written(marks.join(sketch, "cell").groupBy(*KEY).agg(F.collect_set("cell").alias("cells")), f"{folder}/hits")
    schema = "id long, text_key long, start long, first long, last long, later boolean"
    found = written(texts.join(hits, KEY).select(*KEY, "text", "cells").mapInArrow(find_repeats(size), schema), f"{folder}/windows")
    place = F.struct(*KEY, "start")
    earliest = F.min(place).over(Window.partitionBy("first", "last"))  # a row per passage and slice of texts at most
    repeats = found.where("not later").withColumn("earliest", earliest).where(place != F.col("earliest"))
    repeats = repeats.select(*KEY, "start").union(found.where("later").select(*KEY, "start"))
    gone = written(repeats.groupBy(*KEY).agg(F.collect_set("start").alias("starts")), f"{folder}/repeats")
    kept = texts.join(gone, KEY, "left").select("id", "text", "starts").mapInArrow(cut(size), "id long, n_words long, n_removed long, kept binary")
    return kept.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept")
    )
