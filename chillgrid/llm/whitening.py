"""Whitening of embeddings with distributed block matrices.

The distinct vectors, centred, become the rows of a block matrix. Multiplying
its transpose by it gives the scatter, whose eigenvectors (a small problem, size
by size) make the whitening matrix; a second multiplication projects every row.
Vectors are first rounded to whole steps, so all sums and products of the fit
are sums of whole numbers and come out the same whatever the partitioning.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillgrid.llm.common import densely_numbered, work_folder, written

#: Rows of one block; the driver handles one small key per block.
BLOCK_ROWS = 4096
RESULT = (
    "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whole_steps(vector: Column, steps: int) -> Column:
    """The entries of ``vector`` in whole steps of 1 / ``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _usable(vector: Column) -> Column:
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return vector.isNotNull() & ~F.exists(vector, lambda c: odd(c.cast("double")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def multiply_in_parts(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """``left`` times ``right`` with the shared dimension dealt out to ``parts`` tasks.

    The Python method has no such parameter: a product of one block would take
    every block of both sides into a single task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """The first whitened components of every vector, fitted on the distinct vectors.

    Returns one row per kept row and component (1 to ``components``, or to the
    size of the vectors if that is less), by falling eigenvalue: the id column,
    component, n (distinct vectors), deviation (summed squares of n times the
    vector less the sum of all, exact), whitened, explained (share of the
    variance) and identity_error (largest difference of the components'
    covariance from the identity). Rows whose vector is null or holds a null or
    non-finite entry are left out; repeated rows each get their own result. A
    vector shorter than others counts as if zeros followed. A component without
    any spread has null ``whitened`` and adds nothing to ``identity_error``.
    A table without usable rows gives an empty result.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors, "whitening")
    kept = vectors.where(_usable(F.col(vector_col))).select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), steps).alias("x"))
    size = kept.agg(F.max(F.size("x"))).first()[0] or 0
    rows = kept.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x"))))
    if not size:
        return spark.createDataFrame([], RESULT).select(F.lit(None).cast(vectors.schema[id_col].dataType).alias(id_col), "*")

    distinct, n = densely_numbered(rows.select("x").distinct(), f"{folder}/distinct")
    sums = dict(distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    # The nearest whole number to each mean is taken off before multiplying, what is left of the mean (under 1) after.
    centre = [(2 * sums[i] + n) // (2 * n) for i in range(size)]
    rest = [sums[i] - n * centre[i] for i in range(size)]
    fit = distinct.select("index", "x", F.zip_with("x", F.lit(centre), lambda x, c: x - c).alias("u"))

    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(fit.select("index", array_to_vector("u").alias("vector"))), n, size)
    blocks = matrix.toBlockMatrix(BLOCK_ROWS, size)
    parts = max(1, min(-(-n // BLOCK_ROWS), 4 * spark.sparkContext.defaultParallelism))
    scatter = multiply_in_parts(blocks.transpose(), blocks, parts).toLocalMatrix().toArray()
    left = np.array(rest, float) / n
    values, axes = np.linalg.eigh(scatter / n - np.outer(left, left))
    k = min(components, size)
    values, axes, total = values[::-1][:k], axes[:, ::-1][:, :k], max(values.sum(), 0.0)
    spread = values > total * 1e-12
    weights = np.where(spread, axes / np.sqrt(np.where(spread, values, 1)), 0)

    whitener = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(size, k, weights.ravel(order="F")))], 1), size, k)
    projected = blocks.multiply(whitener).blocks.map(lambda b: (b[0][0], b[1].toArray().tolist()))
    shift = F.lit((left @ weights).tolist())
    places = spark.createDataFrame(projected, "block long, rows array<array<double>>").select("block", F.posexplode("rows"))
    places = written(
        places.select((F.col("block") * BLOCK_ROWS + F.col("pos")).alias("index"), F.zip_with("col", shift, lambda w, s: w - s).alias("w")),
        f"{folder}/projected",
    )
    pairs = [(i, j) for i, j in combinations_with_replacement(range(k), 2) if spread[i] and spread[j]]
    found = places.agg(F.count("*"), *(F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) for i, j in pairs)).first()
    error = max((abs(c - (i == j)) for c, (i, j) in zip(found[1:], pairs)), default=0.0)

    wide = lambda c: c.cast("decimal(38,0)")
    exactly = lambda whole: wide(F.lit(str(whole)))
    square = wide(_total(F.transform("u", lambda u: u * u))) * exactly(n * n)
    cross = wide(_total(F.zip_with("u", F.lit(rest), lambda u, r: u * r))) * exactly(2 * n)
    deviation = wide(square - cross + exactly(sum(r * r for r in rest)))
    classes = written(fit.withColumn("deviation", deviation).join(places, "index").select("x", "deviation", "w"), f"{folder}/classes")
    parts_of = F.array(*(
        F.struct(
            F.lit(i + 1).alias("component"),
            (F.get("w", F.lit(i)) if spread[i] else F.lit(None).cast("double")).alias("whitened"),
            F.lit(float(values[i] / total) if total else None).cast("double").alias("explained"),
        )
        for i in range(k)
    ))
    return rows.join(classes, "x").select("id", "deviation", F.explode(parts_of).alias("part")).select(
        F.col("id").alias(id_col), "part.component", F.lit(n).cast("long").alias("n"), "deviation",
        "part.whitened", "part.explained", F.lit(float(error)).alias("identity_error"),
    )
