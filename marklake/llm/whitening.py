"""Whitens embeddings: uncorrelated components of variance one, strongest first.

Vectors are indexed into the row blocks of a Spark MLlib BlockMatrix.  The centred matrix
times its transpose gives the scatter of the dimensions, which is small and is
decomposed on the driver; a second product with the whitening matrix projects the rows.

Entries are first rounded to a grid of integers, so that sums and means are exact and do
not depend on how rows are dealt out.  Equal vectors count once in the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.session import materialize

COMPONENTS = 16
#: Grid steps in one unit of an embedding entry, and the integer that stands for 0.
STEPS, ZERO = 64, 1_000_000
#: Rows in a block, and blocks that one task multiplies and adds up.
BLOCK_ROWS, BLOCKS_AT_ONCE = 4096, 8
#: Components below this share of all variance are noise of the arithmetic.
LEAST_SHARE = 1e-12


def with_row_numbers(rows: DataFrame, label: str) -> DataFrame:
    """Stores the rows with ``row``, numbers from 0 without gaps."""
    marked = materialize(rows.withColumn("mark", F.monotonically_increasing_id()), label)
    part = F.shiftright("mark", 33)
    sizes = dict(marked.groupBy(part).count().collect())  # one number for each partition
    before, so_far = [], 0
    for k in sorted(sizes):
        before.append((k, so_far))
        so_far += sizes[k]
    firsts = rows.sparkSession.createDataFrame(before, "part long, first long")
    return marked.join(F.broadcast(firsts), part == F.col("part")).withColumn(
        "row", F.col("first") + F.col("mark").bitwiseAND((1 << 33) - 1)).drop("mark", "part", "first")


def on_grid(vectors: DataFrame, embedding: str) -> DataFrame:
    """Adds the integer vector ``x``; rows whose vector is null, empty or not all finite numbers go."""
    entry = lambda c: F.floor(STEPS * c.cast("double")) + ZERO
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vectors.where((F.size(embedding) > 0) & F.forall(embedding, finite)).withColumn("x", F.transform(embedding, entry))


@dataclass
class Fit:
    """Count and sums of the different vectors, components by falling variance, and the whole variance."""

    vectors: int
    sums: list[int]
    axes: np.ndarray
    variance: np.ndarray
    whole: float

    def from_mean(self, x: Column) -> Column:
        """``vectors`` times the distance from the mean, an exact integer for each dimension."""
        return F.zip_with(x, F.array(*map(F.lit, self.sums)), lambda a, s: self.vectors * a - s)


def _blocks(rows: DataFrame, values: Column, width: int) -> BlockMatrix:
    """Rows (``row``, numbers) as blocks of whole rows."""
    numbers = rows.select("row", array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(numbers, "vector")).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.

    The sum runs over all row blocks.  It is split into many partial sums, an option that
    only the JVM class offers; otherwise all blocks would meet in one task.
    """
    parts = -(-matrix.numRowBlocks // BLOCKS_AT_ONCE)
    turned = matrix.transpose()._java_matrix_wrapper
    product = BlockMatrix(turned.call("multiply", matrix._java_matrix_wrapper._java_model, parts), matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, to: np.ndarray) -> BlockMatrix:
    spark = matrix.blocks.ctx
    small = spark.parallelize([((0, 0), Matrices.dense(*to.shape, to.ravel(order="F")))])
    return matrix.multiply(BlockMatrix(small, *to.shape))


def _fit(distinct: DataFrame, components: int) -> tuple[Fit, BlockMatrix]:
    width, widest, vectors = distinct.agg(F.min(F.size("x")), F.max(F.size("x")), F.count("*")).first()
    if width != widest:
        raise ValueError(f"vectors have between {width} and {widest} entries; whitening needs one length")
    sums = list(distinct.agg(*(F.sum(F.col("x")[k]) for k in range(width))).first())
    fit = Fit(vectors, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    centred = _blocks(distinct, F.transform(fit.from_mean(F.col("x")), lambda v: v / F.lit(float(vectors))), width)
    variance, axes = np.linalg.eigh(_scatter(centred) / vectors)
    fit.whole = float(variance.sum())
    best = [k for k in np.argsort(-variance, kind="stable")[:components] if variance[k] > LEAST_SHARE * max(fit.whole, 1.0)]
    fit.axes, fit.variance = axes[:, best], variance[best]
    return fit, centred


def whiten(vectors: DataFrame, *, vector_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its ``whitened`` coordinate and how much variance the component explains.

    Columns: the id, ``component`` (from 1, strongest first), ``n`` (different vectors in
    the fit), ``deviation`` (squared distance from the mean times n squared, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened fit is from the identity).

    Vectors that are null, empty or hold a null or an infinite or undefined number
    are left out.  Repeated rows stay, each with its coordinates.  Components without
    variance are left out too, so equal vectors alone give no rows.  Vectors of different
    lengths are an error.  Other columns are not read.
    """
    spark = vectors.sparkSession
    schema = T.StructType([T.StructField(vector_id, vectors.schema[vector_id].dataType), T.StructField("component", T.IntegerType()),
                           T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0)),
                           *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    rows = with_row_numbers(on_grid(vectors.select(F.col(vector_id).alias("id"), F.col(embedding).alias("v")), "v").select("id", "x"), "grid-vectors")
    distinct = with_row_numbers(rows.select("x").distinct(), "different-vectors")
    if distinct.isEmpty():
        return spark.createDataFrame([], schema)
    fit, centred = _fit(distinct, components)
    if not len(fit.variance):
        return spark.createDataFrame([], schema)
    to_white = fit.axes / np.sqrt(fit.variance)
    error = float(np.abs(_scatter(_project(centred, to_white)) / fit.vectors - np.eye(len(fit.variance))).max())
    from_mean = fit.from_mean(F.col("x"))
    every = _blocks(rows, F.transform(from_mean, lambda v: v / F.lit(float(fit.vectors))), len(fit.sums))
    white = _project(every, to_white).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    white = spark.createDataFrame(white, "row long, white array<double>")
    exact = T.DecimalType(38, 0)
    squares = F.aggregate(F.transform(from_mean, lambda v: v.cast("decimal(19,0)") * v.cast("decimal(19,0)")), F.lit(0).cast(exact),
                          lambda a, b: (a + b).cast(exact))
    explained = F.array(*(F.lit(float(v / fit.whole)) for v in fit.variance))
    return (rows.select("row", "id", squares.alias("deviation")).join(white, "row")
            .select("id", "deviation", F.posexplode("white").alias("nth", "whitened"))
            .select(F.col("id").alias(vector_id), (F.col("nth") + 1).alias("component"), F.lit(fit.vectors).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("nth")].alias("explained"), F.lit(error).alias("identity_error")))
