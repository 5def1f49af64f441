"""Whitening of embeddings with leading eigenvectors from a block Jacobi-Davidson iteration.

The covariance matrix is never built. Spark multiplies it with a block of
vectors: every task adds up centred rows times their projections, and the sums
that come back are one number for each dimension and vector of the block. The
driver holds only such blocks. Each round solves the projected correction
equations of all open eigenpairs at once by a few MINRES steps, widens the
search space by the corrections and takes new approximations from it by
Rayleigh-Ritz. Pairs whose residual has come down to rounding error are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.store import stored

#: Further vectors in a block, MINRES steps of a round, blocks that the search space holds before it starts anew.
GUARD, INNER, BLOCKS = 8, 4, 4
#: A residual of this share of the largest eigenvalue is rounding error.
ROUNDING = 2e-14
Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, outside: Callable[[np.ndarray], np.ndarray], shifts: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (P (A - shift I) P) t = right, a column for each shift, P = ``outside``.

    The Lanczos vectors of all columns are multiplied in one product a step.
    """
    norm = np.linalg.norm(right, axis=0)
    basis, image = [right / norm], []
    for _ in range(steps):
        v = basis[-1]
        w = outside(product(v) - v * shifts)
        image.append(w)
        for u in basis * 2:  # twice, against rounding
            w = w - u * (u * w).sum(0)
        length = np.linalg.norm(w, axis=0)
        if (length <= 1e-12 * np.linalg.norm(image[-1], axis=0)).any():
            break
        basis.append(w / length)
    out = np.zeros_like(right)
    for c in range(right.shape[1]):
        span = np.column_stack([v[:, c] for v in basis[: len(image)]])
        out[:, c] = span @ np.linalg.lstsq(np.column_stack([w[:, c] for w in image]), right[:, c], rcond=None)[0]
    return out


def added_basis(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal vectors that widen ``basis`` by the directions of ``new`` that it lacks."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-8]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0] if left.shape[1] else left


def leading_eigenpairs(product: Product, dim: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors, by products with a symmetric matrix."""
    block = min(dim, count + GUARD)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, block)))[0]
    image = product(basis)
    locked, values, best, stuck = np.zeros((dim, 0)), np.zeros(0), np.inf, 0
    while True:
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, basis, image = ritz[::-1], basis @ turn[:, ::-1], image @ turn[:, ::-1]
        residual = (image - basis * ritz)[:, :block]
        residual -= locked @ (locked.T @ residual)
        size, need = np.linalg.norm(residual, axis=0), count - len(values)
        top, worst = max([*values[:1], ritz[0]]), size[:need].max()
        stuck = stuck + 1 if best / 2 <= worst < 1e-11 * top else 0
        best = min(best, worst)
        rounding = max(ROUNDING * top, best if stuck > 3 else 0)  # sums can be noisier than expected
        done = int(np.append(size[:need] > rounding, True).argmax())
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        open_ = done + np.flatnonzero(size[done:] > rounding)
        near = np.column_stack([locked, basis[:, open_]])
        correction = minres(product, lambda x: x - near @ (near.T @ x), ritz[open_], -residual[:, open_], INNER)
        width = 2 * block if basis.shape[1] - done + block > BLOCKS * block else basis.shape[1]
        basis, image = basis[:, done : done + width], image[:, done : done + width]
        new = added_basis(np.column_stack([locked, basis]), correction)
        if new.shape[1]:
            basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])
        else:  # the basis spans all that is left: renew its images, which carry the errors of every turn
            basis = np.linalg.qr(basis)[0]
            image = product(basis)


def whitened_components(
    vectors: DataFrame, count: int = 32, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Whitened leading components of every vector: uncorrelated, each with variance 1.

    A component c counts as x = floor(``scale`` * c) + 1,000,000. Returns per row
    and component (from 1, by falling variance) the id, ``component``, ``n``
    (vectors fitted on), ``deviation`` (sum over dimensions of (n * x - sum)
    squared, exact, null if it exceeds a long), ``whitened``, ``explained`` (the
    component's share of the total variance) and ``identity_error`` (largest
    difference between the covariance of all whitened values and the identity).

    All usable vectors are fitted on. Vectors that are null, empty or hold null
    or non-finite entries take no part, nor do those of another length than the
    most frequent one (of equally frequent lengths, the larger). Repeated rows
    each count. Directions without variance have no whitened values and are left
    out, so equal vectors, a single vector or none give an empty result.
    """
    entries = F.col(vector_column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    codes = F.transform(entries, lambda c: F.floor(c * scale).cast("long"))  # the shift cancels in every result
    usable = vectors.where(finite & (F.size(entries) > 0)).select(vectors[id_column].alias("id"), codes.alias("x"))
    rows = stored(usable, "codes")
    id_type = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dim, n = lengths or (1, 0)
    rows = rows.where(F.size("x") == dim)

    def matrix(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
        return np.asarray(batch.column(column).flatten()).reshape(-1, dim)

    def summed(part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
        """Sum of ``part`` over all batches: tasks add up their own, Spark adds the tasks' sums cell by cell."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(matrix(b)) for b in batches if b.num_rows)
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

        sums = rows.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
        table, out = sums.toArrow(), np.zeros(int(np.prod(shape)), "int64" if kind == "long" else float)
        out[table["cell"].to_numpy()] = table["value"].to_numpy()
        return out.reshape(shape)

    sums = summed(lambda x: x.sum(0), (dim,), "long")
    mean = sums / max(n, 1)
    total = summed(lambda x: ((x - mean) ** 2).sum(keepdims=True), (1,), "double")[0] / max(n, 1)

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return summed(part, block.shape, "double") / n

    values, axes = leading_eigenpairs(product, dim, min(count, dim)) if total > 0 else (np.zeros(0), np.zeros((dim, 0)))
    kept = values > 1e-12 * total
    values, axes = values[kept], axes[:, kept] / np.sqrt(values[kept])
    k = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return np.vstack([white.T @ white, white.sum(0)])

    seen = summed(moments, (k + 1, k), "double") / n if k else np.zeros((1, 0))
    error = float(np.abs(seen[:k] - np.outer(seen[k], seen[k]) - np.eye(k)).max(initial=0.0))
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if k else 0, 2048):
                piece = batch.slice(at, 2048)
                x = matrix(piece, 1)
                size = ((n * (x - mean)) ** 2).sum(1)
                deviation = pa.array(((n * x - sums) ** 2).sum(1), mask=size > 9.2e18)
                row = pa.array(np.repeat(np.arange(len(x)), k))
                columns = [piece.column(0).take(row), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(row), n), deviation.take(row)]
                columns += [((x - mean) @ axes).ravel(), np.tile(values / total, len(x)), np.full(len(row), error)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    schema = f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(whiten, schema)
