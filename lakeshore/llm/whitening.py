"""Whitening of quantised embeddings: uncorrelated components of variance one.

Quantised vectors repeat, so equal vectors are grouped first. Each distinct vector counts as
often as it occurs: in the sums, in the covariance (one weighted matrix product per task) and
in the check of the result. It is whitened once, and the rows then join it.

Entries are whole numbers. Sums and distances from the mean are therefore exact, and the
covariance is taken of centred values, so it keeps its precision where entries are large and
vary little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import WorkTables

# Below this share of the largest variance, a direction has none: only rounding is left.
NO_VARIANCE = 1e-13

# Squared distances up to here are exact in 64 bits.
EXACT = 9.2e18


def finite(vector: str) -> Column:
    """Whether a vector is there and has only finite entries."""
    infinite = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(infinite, F.lit(True))


def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """A column of lists of equal length as the rows of a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def weighted_products(vectors: DataFrame, width: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``n`` times the outer product of their centred vector."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = centred(batch)
            total += (values * batch.column("n").to_numpy()[:, None]).T @ values
        at = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["place", "total"])

    rows = vectors.mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(width * width)
    total[rows.column("place").to_numpy()] = rows.column("total").to_numpy()
    return total.reshape(width, width)


def exact_sums(vectors: DataFrame, width: int) -> list[int]:
    """The sum of each entry over all rows, as often as they occur."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch.column("n").to_numpy() @ matrix(batch, "vector", width)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(totals)], ["place", "total"])

    rows = vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r.total) for r in sorted(rows, key=lambda r: r.place)]


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (how many vectors there are), ``deviation``, ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``.

    ``vectors`` has arrays of longs. ``deviation`` is the squared distance from the mean times
    ``n`` squared: a whole number, or null beyond 64 bits. ``identity_error`` is measured on
    the result: the furthest that any entry of its covariance is from the identity matrix.

    Null vectors, empty ones and those with a null entry are left out, and so are those whose
    length isn't the most common one. Repeated rows and rows without id count and are
    returned like others; other columns are ignored. Where a component has no variance,
    ``whitened`` is null. A table without vectors gives no rows."""
    spark, work = vectors.sparkSession, WorkTables(vectors.sparkSession, "whitening")
    rows = vectors.where(finite(vector_col)).select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("vector"))
    distinct = work.keep(rows.groupBy("vector").agg(F.count("*").alias("n")), "distinct")
    lengths = distinct.groupBy(F.size("vector").alias("width")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width, n = lengths or (1, 0)
    distinct = distinct.where(F.size("vector") == width)
    kept = min(components, width)
    sums = np.array(exact_sums(distinct, width) or [0] * width, np.int64)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (n * matrix(batch, "vector", width) - sums) / n

    covariance = weighted_products(distinct, width, centred) / max(n, 1)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:kept], directions[:, ::-1][:, :kept]
    varying = variances > NO_VARIANCE * max(variances[0], 0)
    scaled = directions / np.sqrt(np.where(varying, variances, 1)) * varying

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                off = n * matrix(batch, "vector", width) - sums
                fits = np.square(off.astype(float)).sum(axis=1) < EXACT
                ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * kept)
                found = pa.ListArray.from_arrays(ends, pa.array((off / n @ scaled).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vector"), batch.column("n"), pa.array(np.square(off).sum(axis=1), mask=~fits), found], ["vector", "n", "deviation", "whitened"]
                )

    white = work.keep(distinct.mapInArrow(project, "vector array<long>, n long, deviation long, whitened array<double>"), "whitened")
    # Whitened values are centred, as a sum of centred ones.
    result = weighted_products(white.select("n", "whitened"), kept, lambda batch: matrix(batch, "whitened", kept)) / max(n, 1)
    error = float(np.abs(result - np.diag(varying.astype(float))).max())

    shares = (variances / max(np.trace(covariance), 1e-300)).tolist()
    listed = [(k + 1, share if here else 0.0, bool(here)) for k, (share, here) in enumerate(zip(shares, varying))]
    about = F.broadcast(spark.createDataFrame(listed, "component int, explained double, varying boolean"))
    joined = rows.join(white.drop("n"), "vector").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return joined.withColumn("component", F.col("place") + 1).join(about, "component").select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.when(F.col("varying"), F.col("whitened")).alias("whitened"),
        "explained",
        F.lit(error).alias("identity_error"),
    )
