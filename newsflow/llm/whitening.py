"""Whitening of embeddings: rows turned onto principal axes and scaled to unit variance.

The axes come from a QR decomposition by shifted Cholesky factors. Each pass sums the
Gram matrix of the centred rows over the cluster, factors it on the driver, and divides
the rows by the factor. A small shift keeps the first factor defined however close to
singular the covariance is; further passes bring the rows to full orthogonality. The
product R of all factors holds the rows' whole covariance in one matrix of
dimension x dimension values. Its singular values and right vectors give the components
to double precision, where a decomposition of the covariance itself would keep only half
of the digits.

Only such small matrices reach the driver. Rows are whole numbers, so their sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.tables import stored
from newsflow.sources.tables import read_table

# Values are counted in steps of 1/64 from a million steps below zero.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
# Passes that a decomposition may take, and the departure from orthogonality at which it ends.
_PASSES = 8
_CLOSE = 1e-12
# Entries of this many steps or more can't be told from infinite ones.
_LARGEST = float(1 << 40)
_BLOCK = 4096


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int, dtype) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension).astype(dtype, copy=False)


def usable_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``vectors`` with whole numbers ``_steps`` for each entry, and the dimension.

    Left out are null and empty vectors, vectors with a null, infinite, NaN or immense
    entry, and vectors of another length than most have.
    """
    good = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) * STEPS < _LARGEST, F.lit(False)))
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & good)
    most = rows.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dimension = most["d"] if most else 0
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(OFFSET))
    return rows.where(F.size(column) == dimension).withColumn("_steps", steps), dimension


@dataclass
class Fit:
    """Whitening components of ``rows`` different vectors. The sum of their entries in each
    dimension is ``rows * mean + rest``, all whole numbers."""

    rows: int
    mean: np.ndarray
    rest: np.ndarray
    axes: np.ndarray  # dimension x components
    scales: np.ndarray  # standard deviation on each axis
    explained: np.ndarray  # its share of the total variance

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``rows`` times the distance of ``x`` from the mean, exactly."""
        apart = x - self.mean
        if int(np.abs(apart).max(initial=0)) * self.rows >= 1 << 62:
            apart = apart.astype(object)
        return self.rows * apart - self.rest

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.rows).astype(np.float64)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / self.scales


def _summed(rows: DataFrame, width: int, values: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """Sum over all rows of the array that ``values`` gives for a block of them, as one flat list."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch.column(0), width, np.int64)
            for start in range(0, len(x), _BLOCK):
                part = values(x[start : start + _BLOCK]).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    total = F.sum(F.col("value").cast("decimal(38, 0)") if kind == "long" else "value")
    sums = rows.select("_steps").mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(total.alias("value"))
    return [r.value for r in sums.orderBy("at").collect()]


def fit_whitening(distinct: DataFrame, dimension: int, components: int = COMPONENTS) -> Fit | None:
    """Fits on the rows of ``distinct`` (``_steps``); None if they do not differ."""
    n = distinct.count()
    if not n:
        return None
    sums = [divmod(int(s), n) for s in _summed(distinct, dimension, lambda x: x.sum(axis=0), "long")]
    mean, rest = np.array(sums, dtype=np.int64).T
    fit = Fit(n, mean, rest, np.eye(dimension), np.ones(dimension), np.ones(dimension))
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = fit.centred(x).T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return q @ q.T

    r = np.eye(dimension)
    for number in range(_PASSES):
        g = np.reshape(_summed(distinct, dimension, gram), (dimension, dimension))
        if not number:
            norm = np.linalg.norm(g, 2)
            if not norm:
                return None
        # Once orthogonal, the Gram matrix is its own square: 1 on the axes in use, 0 on others.
        elif number == _PASSES - 1 or np.abs(g @ g - g).max() < _CLOSE:
            break
        shift = 11 * (n * dimension + dimension * (dimension + 1)) * np.finfo(float).eps / 2
        shift = min(shift, 1e-10) * (norm if not number else 1.0)
        factor = np.linalg.cholesky(g + shift * np.eye(dimension)).T
        factors.append(factor)
        r = factor @ r
    # What the last pass left of the rows' Gram matrix belongs to R.
    values, vectors = np.linalg.eigh(g)
    left = np.sqrt(np.maximum(values, 0))[:, None] * (vectors.T @ r)
    _, lengths, axes = np.linalg.svd(left)
    # A fixed sign, so that reruns agree.
    axes *= np.where(np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], 1) < 0, -1.0, 1.0)
    used = min(components, int((lengths > lengths[0] * dimension * np.finfo(float).eps).sum()))
    return Fit(n, mean, rest, axes[:used].T, lengths[:used] / np.sqrt(n), lengths[:used] ** 2 / (lengths**2).sum())


def identity_error(distinct: DataFrame, fit: Fit, dimension: int) -> float:
    """Largest departure of the whitened rows' covariance from the identity."""

    def product(x: np.ndarray) -> np.ndarray:
        white = fit.whiten(x)
        white = np.hstack([white, np.ones((len(white), 1))])
        return white.T @ white

    size = len(fit.scales)
    moments = np.reshape(_summed(distinct, dimension, product), (size + 1, size + 1)) / fit.rows
    means = moments[:size, size]
    return float(np.abs(moments[:size, :size] - np.outer(means, means) - np.eye(size)).max())


def _squares(deviations: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; None where it exceeds a long."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest * largest * deviations.shape[1] < 1 << 63:
        return (deviations * deviations).sum(axis=1).tolist()
    sums = [sum(v * v for v in row) for row in deviations.tolist()]
    return [s if s < 1 << 63 else None for s in sums]


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Fit | None, float]:
    """(``vectors`` with ``whitened`` and ``deviation``, fit, identity error).

    The fit weighs each different vector once, however many rows repeat it. ``whitened``
    holds the row's place on each component; components without variance are left out, so
    there are fewer where vectors hardly differ. ``deviation`` is the row's squared distance
    from the mean, times the square of the number of vectors fitted. It is null where it
    exceeds a long. Vectors that :func:`usable_vectors` leaves out have no row. Without
    two different vectors there are no rows. New columns replace those of the same name.
    """
    held = vectors.select(F.struct("*").alias("_row"), F.col(column).alias("_vector"))
    rows, dimension = usable_vectors(held, "_vector")
    passed = [f for f in vectors.schema.fields if f.name not in ("whitened", "deviation")]
    schema = T.StructType(passed + [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    distinct = stored(rows.select("_steps").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, dimension, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema), None, 0.0
    error = identity_error(distinct, fit, dimension)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                part = batch.slice(start, _BLOCK)
                x = _matrix(part.column("_steps"), dimension, np.int64)
                white = fit.whiten(x)
                offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_row"),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                        pa.array(_squares(fit.deviations(x)), pa.int64()),
                    ],
                    ["_row", "whitened", "deviation"],
                )

    row = rows.schema["_row"].dataType
    out = rows.select("_row", "_steps").mapInArrow(
        place, T.StructType([T.StructField("_row", row), *schema.fields[-2:]])
    )
    return out.select(*[F.col(f"_row.`{f.name}`") for f in passed], "whitened", "deviation"), fit, error


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's place on each of the leading components."""
    rows, fit, error = whitened(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    explained = fit.explained.tolist() if fit else []
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.rows if fit else 0).cast("long").alias("n"),
        "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
