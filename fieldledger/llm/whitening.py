"""Whitened principal components of embeddings, found by contour integration.

Spark counts, sums and multiplies the vectors; what it leaves is one matrix
with the vectors' dimension. An interval of its eigenvalues is enclosed by a
circle in the complex plane. Solving shifted systems at a few points of the
circle and adding up the solutions projects any vectors onto the eigenvectors
of that interval (the FEAST algorithm); Rayleigh-Ritz extracts them. The signs
of a factorised shifted matrix (its inertia) count the eigenvalues above a
number, which cuts the spectrum into intervals and proves that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.session import new_output_dir
from fieldledger.sources.tables import read_table

#: Entries become whole numbers: so many steps for 1, counted from an origin that keeps them positive.
STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: Eigenvalues sought in one interval, and points on its half circle.
IN_INTERVAL, POINTS = 8, 8
#: Part of the total variance under which a component counts as constant.
NEGLIGIBLE = 1e-12
#: Vectors handled at a time.
ROWS = 4096


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above shift, from the inertia of the shifted symmetric matrix."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        k = int(np.diagonal(size).argmax())
        i, j = np.unravel_index(int((size - np.diag(np.diagonal(size))).argmax()), rest.shape)
        pivots = [k] if size[k, k] >= 0.64 * size[i, j] else [i, j]
        if not size[pivots[0], pivots[-1]]:
            break  # all that remains is zero
        block = rest[np.ix_(pivots, pivots)]
        # A block of two has one eigenvalue on each side.
        above += len(pivots) == 2 or block[0, 0] > 0
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return above


def eigenvalue_intervals(matrix: np.ndarray, k: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) of intervals that hold the k largest eigenvalues, highest first."""
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.001
    floor = NEGLIGIBLE * float(np.trace(matrix))
    found, waiting, had = [], [(floor, top, count_above(matrix, floor), 0)], 0
    while waiting and had < k:
        low, high, from_low, from_high = waiting.pop()
        inside = from_low - from_high
        if inside <= IN_INTERVAL or high - low < 1e-7 * top:
            if inside:
                found.append((low, high, inside))
                had += inside
            continue
        middle = (low + high) / 2
        from_middle = count_above(matrix, middle)
        waiting += [(low, middle, from_low, from_middle), (middle, high, from_middle, from_high)]
    return found


def eigenvectors_inside(matrix: np.ndarray, low: float, high: float, inside: int, rounds: int = 60) -> np.ndarray:
    """Eigenvectors of all eigenvalues in an interval that holds so many, as columns."""
    n, scale = len(matrix), np.abs(matrix).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (1 + nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    random, width = np.random.default_rng(0), min(n, 2 * inside + 4)
    basis = random.standard_normal((n, width))
    for k in range(1, rounds + 1):
        solved = np.linalg.solve((centre + radius * turn)[:, None, None] * np.eye(n) - matrix, np.broadcast_to(basis, (POINTS, *basis.shape)).astype(complex))
        projected = np.tensordot(weights / 2 * radius * turn, solved, axes=1).real
        basis, _ = np.linalg.qr(projected)
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        hit = (values > low) & (values <= high)
        left = np.abs(matrix @ basis - basis * values).max(axis=0)
        if hit.sum() == inside and left[hit].max() <= 1e-13 * scale * np.sqrt(n):
            return basis[:, hit]
        if k % 10 == 0 and basis.shape[1] < n:  # eigenvalues close outside take up the room
            more = min(n - basis.shape[1], basis.shape[1])
            basis = np.column_stack([basis, random.standard_normal((n, more))])
    raise ArithmeticError(f"{inside} eigenvalues between {low} and {high} were not all found in {rounds} rounds")


def largest_components(matrix: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit eigenvectors as columns; fewer if the rest are zero."""
    if not len(matrix) or np.trace(matrix) <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    found = [eigenvectors_inside(matrix, *interval) for interval in eigenvalue_intervals(matrix, k)]
    basis, _ = np.linalg.qr(np.column_stack(found))
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    best = np.argsort(-values, kind="stable")[:k]
    return values[best], (basis @ rotation)[:, best]


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """(vec_id, x): vectors without null or non-finite entries as whole numbers; of other lengths than most: left out."""
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    lengths = usable.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), "d").first()
    x = F.transform(entries, lambda c: F.floor(c * STEPS) + ORIGIN)
    return usable.where(F.size(column) == (lengths["d"] if lengths else 0)).select("vec_id", x.alias("x"))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def parts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of bounded length without empty ones."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def covariance(fit: DataFrame, n: int, centre: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the centred (and projected) vectors; tasks add up their products, Spark the tasks'."""

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in parts_of(batches):
            rows = matrix_of(batch.column("x")) - centre
            rows = rows if project is None else rows @ project
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "product"])

    size = len(centre) if project is None else project.shape[1]
    out = np.zeros((size, size))
    for row in fit.mapInArrow(multiply, "i bigint, j bigint, product double").groupBy("i", "j").agg(F.sum("product").alias("s")).toLocalIterator():
        out[row["i"], row["j"]] = out[row["j"], row["i"]] = row["s"] / n
    return out


def column_sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each dimension."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in parts_of(batches):
            n, total = n + batch.num_rows, total + matrix_of(batch.column("x")).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array([n] * len(total))], names=["i", "s", "n"])

    found = fit.mapInArrow(add, "i bigint, s bigint, n bigint").groupBy("i").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).orderBy("i").collect()
    return (found[0]["n"] if found else 0), np.array([r["s"] for r in found], dtype=np.int64)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Rows (vec_id, component, n, deviation, whitened, explained, identity_error) for every usable vector.

    Vectors are rounded down to whole steps first, so all sums are exact. Mean
    and covariance are those of the n distinct vectors: copies count once, but
    each row gets its result. deviation is the squared distance from the mean
    times n squared (null where it is too large for a long), explained the
    component's part of the variance, and identity_error how far the whitened
    vectors' covariance is from the identity. Components are numbered from 1 by
    falling variance; those without variance are left out, so equal vectors
    alone give no rows.

    Left out are vectors that are null, empty, hold null or non-finite entries
    or have another length than most. Rows without vec_id count like all
    others. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, column)
    path = new_output_dir(spark, "vectors")
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<bigint>").parquet(path)
    n, total = column_sums(fit)
    centre = total / max(n, 1)
    spread = covariance(fit, n, centre)
    values, basis = largest_components(spread, components)
    scaled = basis / np.sqrt(values)
    explained = values / (np.trace(spread) or 1.0)
    error = float(np.abs(covariance(fit, n, centre, scaled) - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in parts_of(batches):
            x = matrix_of(batch.column("x"))
            away = n * x - total
            deviation = (away * away).sum(axis=1)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
            every = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(every)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(every), n)),
                    pa.array(deviation[every], mask=~fits[every]),
                    pa.array(((x - centre) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(every), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
