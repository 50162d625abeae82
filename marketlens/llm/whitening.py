"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of equal variance.  The centred vectors are
rows of a block matrix.  Its transpose times itself gives the scatter matrix, whose
eigenvectors are found on the driver (a square of the vectors' length, whatever their
number), and a second product projects all rows on the strongest of them.

Entries are rounded down to 1/1024 and shifted to positive integers, so sums are exact and
vectors are centred without loss.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import store

COMPONENTS = 8
#: Vectors per block.
BLOCK_ROWS = 4_096
SCALE, SHIFT = 1024, 100_000
#: Eigenvalues below this share of the total variance are rounding errors of zero.
LEAST_SHARE = 1e-12

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _numbered(vectors: DataFrame, vector: str) -> DataFrame:
    """``(vec_id, x, index)`` of the sound vectors, numbered from 0 without gaps."""
    whole = F.transform(vector, lambda c: c.cast("double"))
    sound = F.coalesce(F.forall(whole, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)
    usual = vectors.where(sound).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    scaled = F.transform(whole, lambda c: F.floor(SCALE * c) + SHIFT)
    rows = store(
        vectors.where(sound & (F.size(vector) == (usual["size"] if usual else 0)))
        .select(F.col("vec_id").cast("long"), scaled.alias("x"), F.monotonically_increasing_id().alias("place")), "scaled_vectors",
    )
    part = F.shiftright("place", 33)  # the upper bits number the partition, the lower ones its rows
    counts = sorted(rows.groupBy(part.alias("part")).count().collect())
    ends = np.cumsum([0] + [row["count"] for row in counts]).tolist()
    firsts = rows.sparkSession.createDataFrame([(row["part"], end) for row, end in zip(counts, ends)], "part long, first long")
    return rows.withColumn("part", part).join(F.broadcast(firsts), "part").select(
        "vec_id", "x", (F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("index")
    )


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the blocks of the inner dimension dealt over ``splits`` tasks per block of the result.

    The Python method has no such argument and would send all rows to one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _axes(scatter: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Projection on the strongest components with unit variance (one a column), and their shares of the variance."""
    values, axes = np.linalg.eigh(scatter / n)
    total = np.trace(scatter) / n
    strongest = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * total]
    return axes[:, strongest] / np.sqrt(values[strongest]), values[strongest] / total if total else values[strongest]


def _identity_error(projected: DataFrame, n: int, size: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    part = [F.get("whitened", F.lit(i)) for i in range(size)]
    means = projected.agg(*[F.avg(p) for p in part]).first()
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = projected.agg(*[F.sum((part[i] - means[i]) * (part[j] - means[j])) for i, j in pairs]).first()
    return max(abs(s / n - (i == j)) for s, (i, j) in zip(sums, pairs))


def whitened(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the strongest component first.

    ``whitened`` is the vector's coordinate on the component, ``explained`` the component's
    share of the variance, ``n`` the number of vectors, ``deviation`` the exact squared
    distance from their mean times ``n`` squared (missing if it exceeds a long), and
    ``identity_error`` how far the result is from uncorrelated unit variance.

    Vectors that are missing or empty, have missing or infinite entries, or differ in length
    from most others are left out.  Components without variance are left out, so equal
    vectors give no rows.  Repeated rows count each.
    """
    rows = _numbered(vectors, vector)
    spark = rows.sparkSession
    sums = [row["s"] for row in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    if not sums:
        return spark.createDataFrame([], SCHEMA)
    n, size = rows.count(), len(sums)
    mean = F.array(*map(F.lit, sums))
    apart = F.zip_with("x", mean, lambda x, s: n * x - s)
    centred = rows.select("index", array_to_vector(F.transform(apart, lambda d: d / n)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred), n, size)
    blocks = matrix.toBlockMatrix(BLOCK_ROWS, size)
    splits = -(-n // BLOCK_ROWS)
    scatter = _product(blocks.transpose(), blocks, splits).toLocalMatrix().toArray()
    axes, shares = _axes(scatter, n, components)
    if not len(shares):
        return spark.createDataFrame([], SCHEMA)

    projection = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*axes.shape, axes.ravel("F")))])
    result = _product(blocks, BlockMatrix(projection, size, len(shares)), 1).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", result._java_matrix_wrapper._java_model)  # a DataFrame, unlike the property rows
    projected = store(projected.select("index", vector_to_array("vector").alias("whitened")), "whitened_vectors")
    error = _identity_error(projected, n, len(shares))

    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    return (
        rows.select("vec_id", "index", square.try_cast("long").alias("deviation")).join(projected, "index")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(F.array(*map(F.lit, shares.tolist())), F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
        )
    )
