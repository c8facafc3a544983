"""Byte-pair encoding and decoding through one table of distinct words.

Texts are stored as blocks: the distinct words of some neighbouring texts, and for
every place in them which word stands there. Spark collects the distinct words of
all blocks, encodes each once, and turns every id in use into its token piece by a
join with the vocabulary. Ids are joined back to the words of the blocks, pieces to
the ids, and both take the words' places.

A block lists a word once, so the commonest word has one row per block, not one
per occurrence. Words travel in lists, one per block and share of all words, and
the places, by far the largest part, stay where they were written.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillgrid.llm.common import PLACE_BITS, work_folder, written, written_by_key

#: Texts are handled in groups of about this many bytes, and a task remembers at most this many words.
SLICE_BYTES, MOST_WORDS = 8_000_000, 400_000
#: Texts of about this many bytes make a stored block; a longer text is a block of its own. Larger blocks repeat fewer words.
BLOCK_BYTES = 16_000_000
#: Punctuation between a letter or digit and white space. It is a word of its own, unless an apostrophe or the
#: bar of a special token takes part.
LAST_MARKS = r"([A-Za-z0-9])([!-&(-/:-@\[-`{}~]+)(\s|$)"


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file on the machine that starts the job; it is sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in groups whose texts take about ``most`` bytes."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(sizes):
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


class WordTable:
    """Token ids of distinct words, filled as words turn up.

    ``split`` cuts texts into words so that each can be encoded alone, and
    ``encode`` gives the ids of a list of words.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], split: Callable[[pa.Array], pa.Array]):
        self._encode, self._split, self._ids = encode, split, {}

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the place in it where each text starts (and the last ends)."""
        words = self._split(texts.cast(pa.large_string()))
        distinct = pc.dictionary_encode(words.flatten())
        names = distinct.dictionary.to_pylist()
        if len(self._ids) > MOST_WORDS:
            self._ids.clear()
        new = [w for w in names if w not in self._ids]
        for w, ids in zip(new, self._encode(new), strict=True):
            self._ids[w] = np.asarray(ids, "<u4").tobytes()
        found = [self._ids[w] for w in names]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.concatenate([[0], np.cumsum(sizes)])
        table, at = np.frombuffer(b"".join(found), "<u4"), distinct.indices.to_numpy(zero_copy_only=False)
        taken = sizes[at]  # ids of each word, in the order of the texts
        ends = np.concatenate([[0], np.cumsum(taken)])
        places = np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], taken)
        return table[places], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


def at_spaces(texts: pa.Array) -> pa.Array:
    """Texts split into words, for tokenizers that drop white space and case; special tokens keep their case."""
    texts = pc.replace_substring(pc.replace_substring_regex(texts, LAST_MARKS, r"\1 \2\3"), "\n", " ")
    # Lower case comes after the replacements, which copy the texts: ascii_lower damages slices of large strings.
    return pc.split_pattern(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)), " ")


def packed(places: np.ndarray) -> bytes:
    """Numbers below 2**32 compressed, with their high bytes, which vary little, side by side."""
    return pa.compress(places.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``packed`` compressed."""
    plain = pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, "u1").reshape(4, n).T).view("<u4").ravel()


def inverse(order: np.ndarray) -> np.ndarray:
    """Where each of the numbers from 0 stands in ``order``."""
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def word_blocks(texts: DataFrame, parts: int) -> DataFrame:
    """Blocks of ``texts`` (id, text): their ids, where each text ends, the distinct words, and the word at every place.

    ``words`` has an entry for each of ``parts`` shares of all words (see ``share``): the
    block's words of that share joined by spaces, or null. ``places`` names a word by its
    rank, the commonest first, which compresses best; ``ranks`` are those of ``words``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << PLACE_BITS
        for batch in slices(batches, "text", BLOCK_BYTES):
            words = at_spaces(batch["text"].cast(pa.large_string()))
            distinct = pc.dictionary_encode(words.flatten())
            ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
            names, at = distinct.dictionary.cast(pa.string()), distinct.indices.to_numpy(zero_copy_only=False)
            rank = inverse(np.argsort(-np.bincount(at, minlength=len(names)), kind="stable"))
            shares = np.fromiter((crc32(w.encode()) % parts for w in names.to_pylist()), np.int64, len(names))
            order = pc.sort_indices(pa.table({"share": shares, "word": names}), [("share", "ascending"), ("word", "ascending")]).to_numpy()
            bounds = np.searchsorted(shares[order], np.arange(parts + 1)).astype(np.int32)
            joined = pc.binary_join(pa.ListArray.from_arrays(bounds, names.take(pa.array(order))), " ")
            joined = pc.if_else(pa.array(np.diff(bounds) > 0), joined, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([packed(rank[at])], pa.binary()), pa.array([packed(rank[order])], pa.binary()), pa.array([len(names)]),
                 pa.ListArray.from_arrays(pa.array([0, parts], pa.int32()), joined)],
                ["block", "ids", "ends", "places", "ranks", "n_words", "words"],
            )
            block += 1

    return texts.mapInArrow(
        run, "block long, ids array<long>, ends array<long>, places binary, ranks binary, n_words long, words array<string>"
    )


def share(word: Column, parts: int) -> Column:
    """Which of ``parts`` shares of all words ``word`` belongs to."""
    return (F.crc32(word.cast("binary")) % parts).cast("int")


def encode_words(words: DataFrame, definition: str) -> DataFrame:
    """``words`` (word) with their token ids as ``tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in slices(batches, "word"):
            found = tokenizer.encode_batch(batch["word"].to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array([e.ids for e in found], pa.list_(pa.int32()))], ["word", "tokens"])

    return words.select("word").mapInArrow(run, "word string, tokens array<int>")


def decode(rows: DataFrame, tokenizer_path: str, key: str, tokens: str = "tokens") -> DataFrame:
    """The text of every row's token ids: ``key``, ``tokens`` and ``decoded``, for tokenizers that part pieces by a space.

    ``key`` must be unique and not null. The ids are joined with the vocabulary, which
    is as small as the tokenizer's file. Null and empty lists come
    back empty, ids that the vocabulary lacks give no text, and no rows give no rows.
    """
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_path))
    vocabulary = [(i, piece) for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()]
    pieces = rows.sparkSession.createDataFrame(vocabulary, "token int, piece string")
    placed = rows.select(F.col(key).alias("key"), F.posexplode_outer(tokens).alias("place", "token"))
    found = placed.join(F.broadcast(pieces), "token", "left")
    in_order = found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "token", "piece"))).alias("found"))
    return in_order.select(
        F.col("key").alias(key), F.array_compact("found.token").alias("tokens"), F.array_join("found.piece", " ").alias("decoded")
    )


def look_up(uses: pa.Table, words: pa.Table) -> pa.Table:
    """Token ids of the words that each block has of one share, in the block's order, and how many each word has."""
    listed = pc.split_pattern(uses["words"].combine_chunks().cast(pa.large_string()), " ")
    at = pc.index_in(listed.flatten().cast(pa.string()), words["word"].combine_chunks())
    ids, ends = words["tokens"].combine_chunks(), listed.offsets.to_numpy() - listed.offsets[0].as_py()
    rows = []
    for start, end in pairwise(ends.tolist()):
        found = ids.take(at[start:end])
        tokens, counts = found.flatten().to_numpy(), pc.list_value_length(found).to_numpy()
        rows.append((len(counts), len(tokens), packed(counts), packed(tokens)))
    n_words, n_tokens, counts, tokens = zip(*rows) if rows else ((),) * 4
    return pa.table({
        "used_in": uses["block"], "share": uses["share"], "n_words": pa.array(n_words, pa.int64()), "n_tokens": pa.array(n_tokens, pa.int64()),
        "counts": pa.array(counts, pa.binary()), "tokens": pa.array(tokens, pa.binary()),
    })


def fill_block(block: pa.Table, found: pa.Table) -> pa.Table:
    """Token ids and decoded text of every text of one block, from the ids of its distinct words and the pieces of all ids."""
    found = found.sort_by("share").to_pylist()
    counts = np.concatenate([unpacked(r["counts"], r["n_words"]) for r in found])
    ids = np.concatenate([unpacked(r["tokens"], r["n_tokens"]) for r in found]).astype(np.int32)
    words = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids)
    ends = np.concatenate([[0], block["ends"][0].values.to_numpy()])
    by_rank = inverse(unpacked(block["ranks"][0].as_py(), block["n_words"][0].as_py()))
    tokens = words.take(pa.array(by_rank[unpacked(block["places"][0].as_py(), int(ends[-1]))]))
    token_ends = tokens.offsets.to_numpy()[ends].astype(np.int32)
    pieces = block["pieces"][0].values
    known = np.searchsorted(pieces.field("token").to_numpy(), tokens.values.to_numpy())
    decoded = pc.binary_join(pa.ListArray.from_arrays(token_ends, pieces.field("decoded").take(pa.array(known))), " ")
    return pa.table({"id": block["ids"][0].values, "tokens": pa.ListArray.from_arrays(token_ends, tokens.values), "decoded": decoded})


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, its token ids as ``tokens``, and the text ``decoded`` from them.

    For tokenizers that drop white space. Ids of rows are whole numbers and may be
    null or repeat; each row gets a result. Null texts count as empty and have no
    tokens; no rows give no rows.
    """
    folder, parts = work_folder(docs, "word_table"), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = written_by_key(word_blocks(texts, parts), f"{folder}/blocks", "block", parts)
    uses = blocks.select("block", F.posexplode("words").alias("share", "words")).where("words is not null")
    distinct = uses.select(F.explode(F.split("words", " ")).alias("word")).distinct()
    words = written(encode_words(distinct, read_tokenizer(tokenizer_path)), f"{folder}/words")
    in_use = words.select(F.explode("tokens").alias("token")).distinct()
    pieces = decode(in_use.withColumn("tokens", F.array("token")), tokenizer_path, "token")
    # One row, as small as the tokenizer's file.
    pieces = pieces.agg(F.array_sort(F.collect_list(F.struct("token", "decoded"))).alias("pieces"))
    found = uses.groupBy("share").cogroup(words.withColumn("share", share(F.col("word"), parts)).groupBy("share")).applyInArrow(
        look_up, "used_in long, share int, n_words long, n_tokens long, counts binary, tokens binary"
    )
    whole = blocks.drop("words").crossJoin(F.broadcast(pieces)).groupBy("block").cogroup(found.groupBy("used_in"))
    return whole.applyInArrow(fill_block, "id long, tokens array<int>, decoded string").withColumnRenamed("id", id_col)
