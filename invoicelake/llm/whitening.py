"""Whitening of embeddings by shifted Cholesky QR.

The vectors are integers, so their centre is exact.  Each pass over the centred
rows adds up their Gram matrix in Spark, a small matrix whatever the number of
rows.  Its Cholesky factor R makes the rows more orthogonal when the next pass
solves for them by R.  The first pass shifts the Gram matrix by a small multiple
of the identity, which keeps the factor defined for nearly dependent
dimensions, and later passes undo what the shift has left.  The product of all
factors is the R of a QR decomposition of the rows.  Its singular vectors are
the principal components, without the loss of half the digits that comes from
taking them of the covariance itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.vectors import common_dimension, matrix
from invoicelake.session import new_run_dir

# Passes stop when the rows are orthogonal to this precision, three or four as a rule.
ORTHOGONAL = 1e-13
MAX_PASSES = 10
# Directions that vary less than this, relative to the largest, carry no information.
SMALLEST_SPREAD = 1e-10

COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, "
           "explained double, identity_error double")


def _add_up(parts: DataFrame, cells: int) -> np.ndarray:
    """The sum of the arrays in ``part``, one for each task, cell by cell."""
    sums = parts.select(F.posexplode("part").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(cells, sums.schema["value"].dataType.simpleString().replace("bigint", "int64"))
    for row in sums.collect():
        total[row.cell] = row.value
    return total


def _sum_of(dimension: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimension + 1, np.int64)
        for batch in batches:
            total[:-1] += matrix(batch.column(0), dimension).sum(axis=0)
            total[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    return run


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def _gram_of(n: int, sums: np.ndarray, factors: list[np.ndarray]):
    """The Gram matrix of the centred rows after solving for them by each factor in turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(sums), len(sums)))
        for batch in batches:
            rows = _centred(matrix(batch.column(0), len(sums)), n, sums).T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            gram += rows @ rows.T
        yield pa.RecordBatch.from_arrays([pa.array([gram.ravel()])], names=["part"])

    return run


def _cholesky(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper factor of the Gram matrix, shifted when asked or when it has none."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps * max(np.linalg.norm(gram, 2), np.finfo(float).tiny)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def principal_components(fit: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and, as rows, unit components of the centred vectors in ``fit``, largest first."""
    size = len(sums)
    factors: list[np.ndarray] = []
    while True:
        gram = _add_up(fit.mapInArrow(_gram_of(n, sums, factors), "part array<double>"), size * size).reshape(size, size)
        spread, axes = np.linalg.eigh((gram + gram.T) / 2)
        # A dimension that depends on others stays at 0, all others end at 1.
        done = factors and np.minimum(abs(spread), abs(spread - 1)).max() < ORTHOGONAL * max(size, 10)
        if done or len(factors) == MAX_PASSES:
            break
        factors.append(_cholesky(gram, n, shifted=not factors))
    # The root of the last Gram matrix is the last factor; it exists for dependent dimensions, too.
    product = np.sqrt(np.maximum(spread, 0))[:, None] * axes.T
    for factor in reversed(factors):
        product = product @ factor
    _, values, components = np.linalg.svd(product)
    signs = np.sign(components[np.arange(size), abs(components).argmax(axis=1)])
    return values, components * signs[:, None]


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The squared distance of n * x from the sums, exact; null beyond 64 bits."""
    apart = n * x - sums
    if len(apart) and float(abs(apart).max()) ** 2 * len(sums) >= 2.0**62:
        exact = [sum(int(v) ** 2 for v in row) for row in apart]
        return [v if v < 2**63 else None for v in exact]
    return (apart * apart).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector of ``vec_id, x`` on the first principal components, scaled to unit variance.

    Centre, components and variances come from every distinct ``x``, each counted
    once, so repeated rows have no weight and get equal results.  Returns a row
    per input row and ``component`` (from 1, by falling variance): ``n`` distinct
    vectors, ``deviation`` (the sum of squares of n * x minus all vectors' sum),
    ``whitened``, the share of all variance that the component ``explained``, and
    ``identity_error``, by how much the covariance of the results differs from
    the identity at most.

    Vectors of another length than most are left out.  Components without
    variance are left out, so a single distinct vector, or none, gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    vectors.select("vec_id", "x").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    size = common_dimension(vectors)
    vectors = vectors.where(F.size("x") == size)
    vectors.select("x").distinct().write.parquet(f"{folder}/distinct")
    fit = spark.read.parquet(f"{folder}/distinct")
    *sums, n = (int(v) for v in _add_up(fit.mapInArrow(_sum_of(size), "part array<long>"), size + 1))
    if n < 2 or not size:
        return spark.createDataFrame([], COLUMNS)
    sums = np.array(sums, np.int64)

    values, axes = principal_components(fit, n, sums)
    kept = int((values[:components] > SMALLEST_SPREAD * values[0]).sum()) if values[0] > 0 else 0
    if not kept:
        return spark.createDataFrame([], COLUMNS)
    explained = values[:kept] ** 2 / (values**2).sum()
    onto = axes[:kept].T / (values[:kept] / np.sqrt(n))

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            rows = _centred(matrix(batch.column(0), size), n, sums) @ onto
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel() / n])], names=["part"])

    found = _add_up(fit.mapInArrow(covariance, "part array<double>"), kept * kept).reshape(kept, kept)
    error = float(abs(found - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(rows), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, n)),
                    pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(rows), kept))),
                    pa.array((_centred(x, n, sums) @ onto).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * kept, error)),
                ],
                names=[c.split()[0] for c in COLUMNS.split(", ")],
            )

    return vectors.mapInArrow(project, COLUMNS)
