"""Pack tokenized documents into sequences of a fixed length, as few as possible.

What a piece needs of a sequence (tokens, one document, attention cost) follows
from its length alone. So the bins are planned from the number of pieces of each
length, a table of at most one row per length, and every piece then looks up
its place by its rank among the pieces of its length. Tokenizing, ranking and
looking up are spread over all tasks.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chillgrid.llm.bpe import WordTable, load_tokenizer, read_tokenizer, slices
from chillgrid.llm.common import work_folder, written

#: The split pattern of the byte-level tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks places to split at.
MARK = "\x1f"
END_ID = 0


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each need counts when a bin is chosen.

    Attention cost is the sum of squared lengths; by default neither it nor the
    number of documents is limited more than the tokens limit them anyway.
    """

    tokens: int = 2048
    documents: int = 2048
    cost: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def byte_encoder(definition: str):
    """A function from words to token ids, equal to the tokenizer's own but faster for short words."""
    import tiktoken

    tokenizer = load_tokenizer(definition)
    # Byte-level vocabularies write the printable bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"] for t in json.loads(definition)["added_tokens"]}
    vocab = json.loads(definition)["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
    fast = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(words: list[str]) -> list[list[int]]:
        own = lambda w: tokenizer.encode(w, add_special_tokens=False).ids
        return [own(w) if any(s in w for s in special) else fast.encode_ordinary(w) for w in words]

    return encode


def before_spaces(texts: pa.Array) -> pa.Array:
    """Texts split before every space; those with two spaces in a row stay whole, as such runs are one token."""
    marked = pc.replace_substring(texts, " ", MARK + " ")
    words = pc.split_pattern(pc.if_else(pc.match_substring(texts, "  "), texts, marked), MARK)
    own = pc.match_substring(texts, MARK)
    if pc.any(own).as_py():  # a text that holds the mark itself stays whole
        kept = [[text] if whole else parts for text, whole, parts in zip(texts.to_pylist(), own.to_pylist(), words.to_pylist(), strict=True)]
        return pa.array(kept, words.type)
    return words


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, longest: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of all documents: id, piece, start, length, ids_crc32, and part and nth (rank by length in the part)."""
    definition = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(byte_encoder(definition), before_spaces)
        part, seen = TaskContext.get().partitionId(), np.zeros(longest + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, starts = words.encode_texts(batch["text"])
            rows = []
            for doc, a, b in zip(batch["id"].to_pylist(), starts[:-1], starts[1:], strict=True):
                own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                first = (len(own) - 1) % longest + 1
                cuts = [0, *range(first, len(own) + 1, longest)]
                for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append((doc, k, x, y - x, zlib.crc32(own[x:y].tobytes()), part, int(seen[y - x])))
                    seen[y - x] += 1
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(run, "id long, piece int, start long, length int, ids_crc32 long, part int, nth long")


def plan_bins(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first, each in the bin that fits it best.

    Bins with the same content are handled together. Returns rows of length,
    first rank, end rank, sequence of the first rank (each next rank goes to the
    next sequence) and offset.
    """
    limit = np.array([capacity.tokens, capacity.documents, capacity.cost], float)
    weights = np.array(capacity.weights)
    free, first, count = np.empty((0, 3)), [], []  # what bins have left, their first number, how many there are
    places, bins = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > limit).any():
            raise ValueError(f"a piece of {length} tokens does not fit into {capacity}")
        rank, end = 0, counts[length]
        while rank < end:
            fits = (free >= need).all(axis=1) & (np.array(count, int) > 0) if len(free) else np.array([], bool)
            if fits.any():
                left = np.where(fits, (((free - need) / limit * weights) ** 2).sum(axis=1), np.inf)
                g = int(left.argmin())
            else:
                each = int((limit // need).min())
                g, more = len(first), -(-(end - rank) // each)
                free = np.vstack([free, limit])
                first.append(bins)
                count.append(more)
                bins += more
            each = int((free[g] // need).min())
            n = min(count[g], (end - rank) // each)  # bins that get as many pieces as they hold
            if not n:
                each, n = end - rank, 1
            offset = capacity.tokens - int(free[g][0])
            for k in range(each):
                places.append((length, rank, rank + n, first[g], offset + k * length))
                rank += n
            if n < count[g]:  # the others stay as they are
                free = np.vstack([free, free[g]])
                first.append(first[g] + n)
                count.append(count[g] - n)
            free[g] -= each * need
            count[g] = n
        keep = free[:, 0] > 0
        free, first, count = free[keep], [f for f, k in zip(first, keep, strict=True) if k], [c for c, k in zip(count, keep, strict=True) if k]
    return places


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    A document is its token ids and a closing id 0, so a null or empty text is
    one token. Only documents longer than a sequence are cut; their first piece
    may be shorter. Columns: the id, piece, start, length, ids_crc32,
    sequence_id, offset. Repeated rows are packed one by one; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    pieces = written(tokenized_pieces(docs, tokenizer_path, capacity.tokens, id_col, text_col), f"{work_folder(docs, 'packing')}/pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part")
    base = by_part.select("part", "length", (F.sum("n").over(earlier) - F.col("n")).alias("base"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row per length
    places = spark.createDataFrame(plan_bins(counts, capacity), "size int, low long, high long, first long, offset long")
    rank = F.col("base") + F.col("nth")
    ranked = pieces.join(base, ["part", "length"]).withColumn("rank", rank)
    here = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return ranked.join(F.broadcast(places), here).select(
        F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset",
    )
