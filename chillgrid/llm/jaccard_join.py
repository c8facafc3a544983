"""Groups of texts whose word shingles overlap, found with parity sketches.

Each shingle flips one place of a very wide parity sketch. The sketch is cut into
pieces, and a piece is stored as the XOR of the hashes of its flipped places. Two
texts differ in at most as many pieces as their sets differ in shingles, and that
number follows from the similarity asked for and the size of the sets. So among
one more piece than that, two similar texts must share one (the pigeonhole
principle). Texts that share a piece are verified on their full shingle sets.

Sizes fall into bands with a fixed number of pieces each. Pieces that hold
nothing but shingles of very many documents would match too often, so every text
takes its pieces in the order of how many other shingles they hold. Equal pieces
have equal places in that order, so this loses no pair.

Only groups are asked for, so texts that are known to be connected are not
compared again: each text is first compared with one other, then with more and
more of those that share a piece but belong to another group, until none is left.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chillgrid.llm.bpe import slices
from chillgrid.llm.common import numbered, without_rows, work_folder, written

#: Shingles are counted in this many cells; a cell is common when this share of the documents falls into it.
CELLS, COMMON_SHARE = 1 << 20, 0.002
#: Sizes where a new band starts grow by this factor; a band has this many pieces for each shingle that may differ.
BAND, ROOM = 1.5, 1.4
#: How many texts of a piece are compared with all others of it, in each round after the first.
FIRST_PIVOTS, MORE_PIVOTS = 4, 16
#: 64-bit words of the short parity sketch that rules out pairs before their texts are compared.
WORDS = 16
#: Sets that a task remembers at most, so as not to give their keys again.
MOST_SEEN = 1_000_000
#: The texts to compare with one text are dealt out to at most this many tasks.
PARTS = 256
M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
S1, S2 = np.uint64(31), np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> S1)) * M1
    x = (x ^ (x >> S2)) * M2
    return x ^ (x >> S1)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like np.unique, which is several times slower on short arrays of hashes."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs without white space of ASCII, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; without words it has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(h))
    if not n:
        return h
    runs = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        runs = mix(runs * M2 + h[k : len(h) - n + 1 + k])
    return sorted_distinct(runs)


def set_name(hashes: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; None for an empty set."""
    if not len(hashes):
        return None
    return int(mix(mix(hashes + M1).sum(keepdims=True) ^ np.bitwise_xor.reduce(hashes, keepdims=True)).view(np.int64)[0])


def short_sketch(hashes: np.ndarray) -> np.ndarray:
    """A parity sketch of WORDS words: two sets differ in at least as many shingles as their sketches in bits."""
    places = ((hashes >> np.uint64(20)) & np.uint64(64 * WORDS - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=64 * WORDS) & 1).astype(np.uint8)).view(np.int64)


def band_starts(longest: int = 1 << 40) -> list[int]:
    starts = [1]
    while starts[-1] < longest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return starts


STARTS = band_starts()


def piece_keys(hashes: np.ndarray, common: np.ndarray, num: int, den: int) -> np.ndarray:
    """Keys of the pieces under which a set looks for others with similarity of at least num / den.

    ``common`` says of each cell whether it is common.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.uint64)
    differ = n * (den - num) // num  # shingles in which a similar set can differ
    own = bisect_right(STARTS, n) - 1
    most = bisect_right(STARTS, n * den // num) - 1  # the band of the largest similar set
    rare = np.concatenate([[0], np.cumsum(~common[(hashes & np.uint64(CELLS - 1)).astype(np.int64)])])
    parity = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(hashes)])
    keys = []
    for band in range(own, most + 1):
        top = STARTS[band + 1] - 1
        pieces = int(ROOM * (top * (den - num) // num)) + (3 if top * (den - num) // num else 1)
        edges = (np.arange(1, pieces, dtype=np.float64) * (2.0**64 / pieces)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [n]])
        # Equal pieces have the same place in this order for both sets, so one of them is among the first of both.
        order = np.lexsort((np.arange(pieces), -np.diff(cuts), -np.diff(rare[cuts])))
        chosen = order[: differ + 1]
        label = mix(chosen.astype(np.uint64) + np.uint64(band << 48))
        keys.append(mix((parity[cuts[chosen + 1]] ^ parity[cuts[chosen]]) + label))
    return np.concatenate(keys)


def common_cells(texts: DataFrame, size: int) -> np.ndarray:
    """Cells into which shingles of at least COMMON_SHARE of all documents fall.

    A task leaves out cells below half that share of its own documents, so a cell
    is surely found from one and a half times the share on. The cells only order
    the pieces, so which ones are found changes no result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, seen = np.zeros(CELLS, np.int32), 0
        for batch in slices(batches, "text"):
            seen += batch.num_rows
            for text in batch["text"].to_pylist():
                cells[(shingles(text, size) & np.uint64(CELLS - 1)).astype(np.int64)] += 1  # counts a repeated cell once
        least = max(2, COMMON_SHARE / 2 * seen)
        found = np.flatnonzero(cells >= least)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(cells[found])], ["cell", "n"])

    least = max(4, COMMON_SHARE * texts.count())
    counts = texts.select("text").mapInArrow(count, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    common = np.zeros(CELLS, bool)
    common[[r[0] for r in counts.where(F.col("n") >= least).select("cell").collect()]] = True  # CELLS at most
    return common


def profiles(texts: DataFrame, size: int) -> DataFrame:
    """Per row: row_no, id, row_key, n_shingles, node (the same for equal sets, null for empty ones) and a short sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(t, size) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["row_no"], batch["id"], batch["row_key"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_name(s) for s in sets], pa.int64()), pa.array([short_sketch(s) for s in sets], pa.list_(pa.int64()))],
                ["row_no", "id", "row_key", "n_shingles", "node", "sketch"],
            )

    return texts.mapInArrow(run, "row_no long, id long, row_key long, n_shingles long, node long, sketch array<long>")


def pieces(texts: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """The piece keys of every set, as rows of key and node; copies of a set in one task give them once.

    They take more room than all else, so they go straight into the shuffle that
    finds shared ones and are never stored.
    """
    common = common_cells(texts, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in slices(batches, "text"):
            if len(seen) > MOST_SEEN:
                seen = {None}
            nodes, keys = [], []
            for text in batch["text"].to_pylist():
                found = shingles(text, size)
                node = set_name(found)
                if node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    keys.append(piece_keys(found, common, num, den).view(np.int64))
            if nodes:
                owners = np.repeat(np.array(nodes, np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(owners)], ["key", "node"])

    return texts.select("text").mapInArrow(run, "key long, node long")


def verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """Those ``pairs`` (a, b) of nodes whose sets are similar; ``nodes`` gives the row_key of a text of each node.

    Each text travels to the one it is compared with, and texts that are in no
    pair stay where they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for a, node, text in zip(batch["a"].to_pylist(), batch["node"].to_pylist(), batch["text"], strict=True):
                found = shingles(text.as_py(), size)
                if node == a:  # comes before all that are compared with it
                    first = found
                    continue
                both = len(first) + len(found)
                shared = both - len(sorted_distinct(np.concatenate([first, found])))
                if den * shared >= num * (both - shared):
                    links.append((a, node))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    parts = pairs.select("a", F.pmod("b", F.lit(PARTS)).alias("part"), F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = parts.join(nodes.select("node", "row_key"), "node")
    found = texts.select("row_key", "text").join(wanted, "row_key").select("a", "part", "node", "text")
    return found.repartition("a", "part").sortWithinPartitions("a", "part", F.col("node") != F.col("a")).mapInArrow(run, "a long, b long")


def connected(groups: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``groups`` (node, comp) after joining the groups that ``links`` (a, b) connect; a group has its least node's name.

    Each step gives every group the least name among its neighbours and then the
    name that this one has got, so the number of steps grows slowly with the
    length of chains.
    """
    comp = lambda x: groups.select(F.col("node").alias(x), F.col("comp").alias(f"comp_{x}"))
    edge = lambda a, b: F.struct(F.col(a).alias("comp_a"), F.col(b).alias("comp_b"))
    both_ways = F.inline(F.array(edge("comp_a", "comp_b"), edge("comp_b", "comp_a")))
    edges = links.join(comp("a"), "a").join(comp("b"), "b").where("comp_a != comp_b").select(both_ways).distinct()
    edges = written(edges, f"{folder}/edges")
    if edges.isEmpty():
        return groups
    names = written(edges.groupBy(F.col("comp_a").alias("old")).agg(F.least(F.min("comp_b"), F.min("comp_a")).alias("new")), f"{folder}/names-0")
    for step in range(1, 10_000):
        near = edges.join(names, edges["comp_b"] == names["old"]).groupBy(F.col("comp_a").alias("old")).agg(F.min("new").alias("near"))
        closer = names.join(near, "old").select("old", "new", F.least("new", "near").alias("next"))
        ahead = names.select(F.col("old").alias("next"), F.col("new").alias("after"))
        moved = closer.join(ahead, "next").select("old", F.least("next", "after").alias("new"), (F.least("next", "after") != F.col("new")).alias("moved"))
        moved = written(moved, f"{folder}/names-{step}")
        names = moved.select("old", "new")
        if moved.where("moved").isEmpty():
            break
    renamed = groups.join(names, groups["comp"] == names["old"], "left").select("node", F.coalesce("new", "comp").alias("comp"))
    return written(renamed, f"{folder}/groups")


def similar_groups(texts: DataFrame, size: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Groups of ``texts`` (row_no, id, text) connected by links of similarity of at least num / den.

    One row per input row: row_no, id, n_shingles, component_id (the smallest id
    that links lead to) and first_row (the row with that id that stays). A null
    text counts as empty; texts without words are alone, and so is each such row.
    Null ids are larger than others. Sets are told apart by 64-bit hashes.
    """
    folder = work_folder(texts, "jaccard_join")
    texts = texts.select("row_no", F.col("id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("id", "text"))  # finds a row again, also if it gets another number when read anew
    rows = written(profiles(texts, size), f"{folder}/profiles")
    piece = Window.partitionBy("key")  # one shuffle finds the shared pieces and their members
    shared = pieces(texts, size, num, den).select("key", "node", F.min("node").over(piece).alias("least"), F.max("node").over(piece).alias("most"))
    members = written(shared.where("least < most").select("key", "node", "least").distinct(), f"{folder}/members")
    groups = written(members.groupBy("node").agg(F.col("node").alias("comp")), f"{folder}/start")
    words = [F.get(F.first("sketch"), F.lit(i)).alias(f"w{i}") for i in range(WORDS)]
    nodes = rows.join(groups, "node", "left_semi").groupBy("node").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"), *words)
    nodes = written(nodes, f"{folder}/nodes")

    sketch = ["n", *(f"w{i}" for i in range(WORDS))]
    apart = sum((F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(w))) for w in sketch[1:]), F.lit(0))
    likely = (F.least("n_a", "n") * den >= F.greatest("n_a", "n") * num) & (apart * (den + num) <= (F.col("n_a") + F.col("n")) * (den - num))
    nearest = members.where("least < node").groupBy("node").agg(F.min("least").alias("a"))
    firsts = nodes.select(F.col("node").alias("a"), *(F.col(c).alias(f"{c}_a") for c in sketch))
    pairs = nearest.join(nodes, "node").join(firsts, "a").where(likely).select("a", F.col("node").alias("b"))
    pairs = written(pairs, f"{folder}/0/pairs")
    groups = connected(groups, verified(pairs, nodes, texts, size, num, den), f"{folder}/0")
    pivots, step, open_pieces = FIRST_PIVOTS, 1, members.select("key", "node")
    while True:
        placed = open_pieces.join(groups, "node")
        mixed = placed.groupBy("key").agg(F.min("comp").alias("low"), F.max("comp").alias("high")).where("low < high").select("key")
        placed = placed.join(mixed, "key").join(nodes.drop("row_key"), "node").select("key", "node", "comp", *sketch)
        open_pieces = written(placed, f"{folder}/{step}/open")
        if open_pieces.isEmpty():
            break
        # Small groups have larger names as a rule, so they are compared with the rest of their piece first.
        order = Window.partitionBy("key").orderBy(F.desc("comp"), "node")
        chosen = open_pieces.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots).drop("place")
        chosen = written(chosen.select("key", *(F.col(c).alias(f"{c}_a") for c in ("node", "comp", *sketch))), f"{folder}/{step}/pivots")
        pairs = open_pieces.join(chosen, (open_pieces["key"] == chosen["key"]) & (F.col("comp") != F.col("comp_a")) & likely).select(
            F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")
        ).distinct()
        pairs = written(pairs, f"{folder}/{step}/pairs")
        groups = connected(groups, verified(pairs, nodes, texts, size, num, den), f"{folder}/{step}")
        done = chosen.select("key", F.col("node_a").alias("node"))
        open_pieces = open_pieces.select("key", "node").join(done, ["key", "node"], "left_anti")
        pivots, step = pivots * MORE_PIVOTS, step + 1

    placed = rows.select("row_no", "id", "n_shingles", "node").join(groups, "node", "left").withColumn("comp", F.coalesce("comp", "node"))
    first = placed.where("comp is not null").groupBy("comp").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_no")).alias("first"))
    first = written(first, f"{folder}/firsts")  # a stored side lets Spark split the rows of a very large group
    return placed.join(first, "comp", "left").select(
        "row_no", "id", "n_shingles", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        F.coalesce("first.row_no", "row_no").alias("first_row"),
    )


def jaccard_groups(docs: DataFrame, size: int = 4, num: int = 85, den: int = 100) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``."""
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").alias("id"), "text")
    return similar_groups(rows, size, num, den).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of similar texts (five-word shingles, similarity 0.8)."""
    rows = numbered(docs, f"{work_folder(docs, 'drop_near_duplicates')}/rows")
    texts = rows.select("row_no", F.col(f"doc.{id_col}").alias("id"), F.col(f"doc.{text_col}").alias("text"))
    groups = similar_groups(texts)
    return without_rows(rows, groups.where("row_no != first_row"))
