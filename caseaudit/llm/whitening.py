"""Whitened embeddings: uncorrelated components of equal variance.

The centred vectors are a tall matrix, kept as distributed blocks.  Its
transpose times itself is the scatter matrix, no larger than the number of
dimensions squared; its eigenvectors, scaled by the inverse roots of the
eigenvalues, whiten the vectors in a second block multiplication.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.llm.common import stage, staging

COMPONENTS = 32
# Rows of one block, and blocks that one task of the scatter product takes.
BLOCK_ROWS, TASK_BLOCKS = 1024, 64

RESULT = ("vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, "
          "identity_error DOUBLE")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` has entries, all of them finite numbers."""
    finite = F.forall("embedding", lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return embeddings.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))


def _numbered(df: DataFrame, put) -> DataFrame:
    """``df`` written with ``row``, which counts its rows from 0 without gaps."""
    placed = put(df.withColumn("_id", F.monotonically_increasing_id()), "vectors")
    task, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    before, total = {}, 0
    for row in placed.groupBy(task.alias("task")).count().orderBy("task").collect():  # one row per written file
        before[row["task"]] = total
        total += row["count"]
    starts = placed.sparkSession.createDataFrame(list(before.items()), "task BIGINT, start BIGINT")
    return (placed.join(F.broadcast(starts), task == F.col("task"))
            .withColumn("row", F.col("start") + place).drop("_id", "task", "start"))


def _blocks(rows: DataFrame, vector: str, n: int, size: int) -> BlockMatrix:
    """The distributed matrix whose rows are ``vector`` at place ``row``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(vector).alias("v")), "v")
    return IndexedRowMatrix(vectors, n, size).toBlockMatrix(BLOCK_ROWS, size)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    PySpark's own ``multiply`` gives all blocks that meet in one result block
    to one task; the underlying method can deal them out to several, which a
    tall matrix needs.
    """
    tasks = 1 + matrix.numRows() // (BLOCK_ROWS * TASK_BLOCKS)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """One column per component, by falling variance, and each component's share of all variance.

    Directions without variance cannot be scaled to one and are left out.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, for ``embeddings`` (``vec_id``, ``embedding`` of whole numbers).

    ``whitened`` is the vector's value on the component; over all rows these
    have mean 0, variance 1 and no correlation, up to ``identity_error``.
    ``explained`` is the component's share of the variance, ``deviation`` the
    squared distance from the mean times ``n`` squared, exactly, and ``n`` the
    number of vectors.

    Rows without a usable vector are left out; repeated rows count as often
    as they occur.  Vectors of different lengths raise an error.  An empty
    table, or vectors without any variance, give an empty result.
    """
    spark = embeddings.sparkSession
    with staging(spark) as put:
        rows = _numbered(usable_vectors(embeddings).select(
            F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<bigint>").alias("x")), put)
        first = rows.agg(F.count("*").alias("n"), F.min(F.size("x")).alias("size"),
                         F.max(F.size("x")).alias("most")).first()
        n, size = first["n"], first["size"]
        if not n:
            return spark.createDataFrame([], RESULT)
        if size != first["most"]:
            raise ValueError(f"vectors have {size} to {first['most']} entries; all need the same number")
        sums = rows.agg(*[F.sum(F.col("x")[i]) for i in range(size)]).first()
        # Centred in whole numbers, so that large means cost no precision.
        apart = F.zip_with("x", F.array(*[F.lit(int(s)) for s in sums]), lambda x, s: x * F.lit(n) - s)
        centred = _blocks(rows.withColumn("c", F.transform(apart, lambda a: a / F.lit(float(n)))), "c", n, size)
        weights, explained = whitening_matrix(_scatter(centred) / n, components)
        if not len(explained):
            return spark.createDataFrame([], RESULT)
        projected = _project(spark, centred, weights, put)
        found = _blocks(projected.withColumn("w", vector_to_array("w")), "w", n, len(explained))
        error = float(np.abs(_scatter(found) / n - np.eye(len(explained))).max())
        shares = F.array(*[F.lit(float(e)) for e in explained])
        deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, a: total + a * a)
        result, _ = stage(
            rows.select("row", "vec_id", deviation.alias("deviation")).join(projected, "row")
            .select("vec_id", "deviation", F.posexplode(vector_to_array("w")).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")), "whitened")
    return result


def _project(spark: SparkSession, centred: BlockMatrix, weights: np.ndarray, put) -> DataFrame:
    """``row`` and ``w``: each centred row times ``weights``."""
    size, width = weights.shape
    one = spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, width, weights.ravel(order="F")))], 1)
    product = centred.multiply(BlockMatrix(one, size, width))
    rows = product.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.asML()))
    return put(rows.toDF(["row", "w"]), "projected")
