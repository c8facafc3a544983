"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are leaves; per group, every ``fanout`` neighbouring nodes become one
parent. Conditional aggregates spread the children of a parent into one column
per slot. All columns joined and hashed give the parent; the columns left and
right of a child's own are its siblings, which the way down hands on from
parents to children. Only digests are shuffled, never rows, and a proof is put
together where its leaf is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillgrid.llm.common import densely_numbered, work_folder, written

PATH = "array<struct<before:string,after:string>>"


def digest_of(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the length in bytes, ``:`` and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def siblings(path: Column) -> Column:
    """The digests beside a leaf's way to the root, level by level, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from ``leaf`` and its siblings."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def climb(nodes: DataFrame, fanout: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level, lowest first, and the root of each tree.

    ``nodes`` has tree, place (from 0 in its tree), n (nodes of the tree),
    digest and row. A parent row holds its children in columns s0, s1 ...
    """
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 0
    roots = nodes.where("n = 1").select("tree", "digest")
    while most > 1:
        slot = lambda k: F.max(F.when(F.col("place") % fanout == k, F.struct("digest", "row"))).alias(f"s{k}")
        parents = nodes.where("n > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("place")).agg(
            F.ceil(F.first("n") / fanout).alias("n"), *map(slot, range(fanout))
        )
        digest = F.sha2(F.concat_ws("", *(f"s{k}.digest" for k in range(fanout))), 256)
        parents = written(parents.withColumn("digest", digest), f"{folder}/level-{len(levels)}")
        levels.append(parents)
        nodes = parents.select("tree", "place", "n", "digest", F.lit(None).cast("boolean").alias("row"))
        roots = roots.union(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // fanout)
    return levels, roots


def descend(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame, fanout: int, folder: str) -> DataFrame:
    """Per node: digest, row, its tree's root as ``top`` and ``path``, its siblings up to the root.

    ``roots`` has tree, top, and the path that leads on from that root.
    """
    def children(parents: DataFrame) -> DataFrame:
        joined = lambda ks: F.concat_ws("", *(f"s{k}.digest" for k in ks))
        slots = F.array(*(
            F.struct(F.lit(k).alias("k"), F.col(f"s{k}").alias("node"), joined(range(k)).alias("before"), joined(range(k + 1, fanout)).alias("after"))
            for k in range(fanout)
        ))
        each = parents.select("tree", "place", "top", "path", F.explode(F.filter(slots, lambda s: s["node"].isNotNull())).alias("s"))
        return each.select(
            "tree", (F.col("place") * fanout + F.col("s.k")).alias("place"), "s.node.digest", "s.node.row", "top",
            F.concat(F.array(F.struct("s.before", "s.after")), "path").alias("path"),
        )

    known = None
    for i, parents in reversed(list(enumerate(levels))):
        placed = parents.where("n = 1").join(roots, "tree")
        if known is not None:
            placed = placed.unionByName(parents.where("n > 1").join(known.select("tree", "place", "top", "path"), ["tree", "place"]))
        known = children(written(placed, f"{folder}/paths-{i}"))
    alone = nodes.where("n = 1").join(roots, "tree").select("tree", "place", "digest", "row", "top", "path")
    return alone if known is None else alone.unionByName(known)


def seal(leaves: DataFrame, fanout: int = 8) -> tuple[str | None, DataFrame]:
    """The root of all ``leaves`` and, per leaf: leaf, row, subroot and path.

    ``leaves`` has the columns group, id, leaf (a hex digest) and row (a struct
    of anything else to keep). Leaves of a group stand by rising id, null first,
    equal ids by digest; groups stand by name in byte order, null first. While a
    group has several nodes, each run of ``fanout`` becomes one, the last run
    also if it is shorter; a lone leaf is its group's root. The groups' roots
    make the root of all in the same way. Without leaves the root is None.
    """
    folder = work_folder(leaves, "merkle")
    leaves = written(leaves.select("group", "id", "leaf", "row"), f"{folder}/leaves")
    ordered, _ = densely_numbered(leaves.orderBy("group", "id", "leaf"), f"{folder}/ordered")
    # A tree is named by the number of its first leaf, so trees stand in the order of their groups.
    trees = ordered.groupBy("group").agg(F.min("index").alias("tree"), F.count("*").alias("n"))
    numbered_trees, n_trees = densely_numbered(trees.orderBy("tree"), f"{folder}/trees")
    same_group = F.col("group").eqNullSafe(F.col("tree_group"))
    nodes = ordered.join(numbered_trees.select(F.col("group").alias("tree_group"), "tree", "n"), same_group).select(
        "tree", (F.col("index") - F.col("tree")).alias("place"), "n", F.col("leaf").alias("digest"), "row"
    )
    levels, subroots = climb(nodes, fanout, f"{folder}/rows")
    tops = subroots.join(numbered_trees.select("tree", "index"), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("index").alias("place"), F.lit(n_trees).cast("long").alias("n"), "digest", F.struct("tree").alias("row")
    )
    tops = written(tops, f"{folder}/subroots")
    upper, root = climb(tops, fanout, f"{folder}/groups")
    end = root.select("tree", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    ways = descend(tops, upper, end, fanout, f"{folder}/groups").select("row.tree", F.col("digest").alias("top"), "path")
    found = root.first()
    proofs = descend(nodes, levels, written(ways, f"{folder}/ways"), fanout, f"{folder}/rows")
    return found and found["digest"], proofs.select(F.col("digest").alias("leaf"), "row", F.col("top").alias("subroot"), "path")


def verify_received(
    docs: DataFrame, columns: Sequence[str], received: dict[str, str], id_col: str = "doc_id", group_col: str = "lang", fanout: int = 8
) -> DataFrame:
    """Check the rows that a receiver holds against the manifest of the rows as they were sent.

    A row's digest covers ``columns``; ``received`` names, for columns that went
    through other hands, the column of ``docs`` with what arrived. Per row: the
    id, leaf, subroot, root, proof_sha256 (of the siblings in a row), folded_root
    (from the received row and the siblings) and verified (it equals the root).
    Nulls count as values; repeated rows and ids are leaves of their own. An
    empty table gives an empty result.
    """
    leaves = docs.select(
        F.col(group_col).alias("group"), F.col(id_col).alias("id"), digest_of([F.col(c) for c in columns]).alias("leaf"),
        F.struct(F.col(id_col).alias("id"), digest_of([F.col(received.get(c, c)) for c in columns]).alias("received")).alias("row"),
    )
    root, proofs = seal(leaves, fanout)
    found = proofs.select(
        F.col("row.id").alias(id_col), "leaf", "subroot", F.lit(root).cast("string").alias("root"),
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), folded(F.col("row.received"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
