"""Rotate and scale vectors so that their main components vary alike and independently.

The covariance is summed up over all vectors in the tasks. Its eigenvectors are
found in single precision and then corrected in extended precision by steps of
matrix products, each of which squares their error. Where eigenvalues lie too close
for a step to tell their vectors apart, the space these span is solved by itself,
relative to the eigenvalues' mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Corrections after which even nested groups of close eigenvalues are solved.
MOST_STEPS = 30


def _clusters(values: np.ndarray, width: np.longdouble) -> list[np.ndarray]:
    """Numbers of the values in groups whose neighbours differ by ``width`` at most."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > width) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    Both are exact to double precision. Equal eigenvalues get some basis of their space.
    """
    exact = np.asarray(matrix, np.longdouble)
    scale = np.sqrt((exact**2).sum())
    vectors = np.linalg.eigh((exact / (scale or 1)).astype(np.float32))[1].astype(np.longdouble)
    negligible = scale * np.longdouble(2)**-58
    for _ in range(MOST_STEPS):
        excess = np.eye(len(exact), dtype=np.longdouble) - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        values = turned.diagonal() / (1 - excess.diagonal())
        mixed = turned - np.diag(values)
        width = 2 * (np.sqrt((mixed**2).sum()) + scale * np.sqrt((excess**2).sum()))
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= width
        change = np.where(near, excess / 2, (turned + values * excess) / np.where(near, 1, gap))
        vectors = vectors + vectors @ change
        np.fill_diagonal(mixed, 0)
        done = np.abs(change).max(initial=0) < 1e-10
        for group in _clusters(values, width):
            if np.abs(mixed[np.ix_(group, group)]).max() <= negligible:
                continue
            part = vectors[:, group]
            inner = part.T @ (exact @ part - values[group].mean() * part)
            inner = (inner / np.abs(inner).max()).astype(float)
            vectors[:, group] = part @ np.linalg.eigh((inner + inner.T) / 2)[1]
            done = False
        if done:
            break
    # Dividing by small gaps has magnified rounding; this step makes vectors orthogonal again.
    vectors = vectors + vectors @ (np.eye(len(exact)) - vectors.T @ vectors) / 2
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """The components of all vectors of one length."""

    count: int
    sums: np.ndarray
    # One column for each component: its direction over the root of its variance.
    projection: np.ndarray
    # Each component's share of the whole variance.
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened components (columns) of integer vectors (rows)."""
        return (self.count * vectors - self.sums) / self.count @ self.projection

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """The exact squared length of each vector's ``count * vector - sums``."""
        parts = self.count * vectors - self.sums
        high, low = parts >> 26, parts & (2**26 - 1)
        sums = ((a * b).sum(1).tolist() for a, b in ((high, high), (high, low), (low, low)))
        return [Decimal((a << 52) + (b << 27) + c) for a, b, c in zip(*sums)]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of a batch, for each length of vectors in it."""
    lengths = np.diff(batch.column("vector").offsets.to_numpy())
    for length in np.unique(lengths[lengths > 0]):
        same = batch.filter(pa.array(lengths == length))
        yield same.column("vec_id"), same.column("vector").flatten().to_numpy().reshape(-1, length)


def _summed(vectors: DataFrame, kind: str, of) -> dict[int, np.ndarray]:
    """By length of vectors, the sum of the arrays that ``of(length, rows)`` gives.

    Every task adds up its own rows first, so what is shuffled and what reaches the
    driver depends on the lengths of vectors, not on their number.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in _by_length(batch):
                part = of(rows.shape[1], rows)
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + part
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, length, np.int32)),
                 pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                names=["length", "place", "value"])

    found = (vectors.mapInArrow(add, f"length int, place int, value {kind}")
             .groupBy("length", "place").agg(F.sum("value").alias("value")).toPandas())
    return {int(length): part.sort_values("place")["value"].to_numpy()
            for length, part in found.groupby("length")}


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of the vectors of each length."""
    sums = _summed(vectors, "bigint", lambda _, rows: np.append(rows.sum(0), len(rows)))
    # Vectors are centred on whole numbers next to the mean, so products stay exact.
    centres = {length: np.rint(s[:-1] / s[-1]).astype(np.int64) for length, s in sums.items()}

    def products(length: int, rows: np.ndarray) -> np.ndarray:
        centred = (rows - centres[length]).astype(float)
        return centred.T @ centred

    fitted = {}
    for length, total in _summed(vectors, "double", products).items():
        count = int(sums[length][-1])
        rest = (sums[length][:-1] - count * centres[length]).astype(np.longdouble) / count
        covariance = total.reshape(length, length).astype(np.longdouble) / count - np.outer(rest, rest)
        values, directions = eigenpairs(covariance)
        trace = covariance.trace()
        values, directions = values[:components], directions[:, :components]
        directions = directions * np.sign(directions[np.abs(directions).argmax(0), range(len(values))])
        # What rounding leaves of a component without variance can't be scaled to one.
        real = values > trace * 1e-15
        projection = np.where(real, directions / np.sqrt(np.where(real, values, 1)), np.nan)
        fitted[length] = Whitening(count, sums[length][:-1], projection.astype(float),
                                   (values / (trace or np.nan)).astype(float))

    def squares(length: int, rows: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(fitted[length].apply(rows))
        return np.vstack([white.T @ white, white.sum(0)])

    for length, total in _summed(vectors, "double", squares).items():
        own = fitted[length]
        total = total.reshape(-1, own.projection.shape[1]) / own.count
        real = np.isfinite(own.projection[0])
        error = total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(real))
        own.identity_error = float(np.abs(error[np.ix_(real, real)]).max(initial=0))
    return fitted


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """A row for each vector and each of its first ``components`` components.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers; its rows
    are read four times. The columns are ``vec_id, component`` (from 1, by falling
    variance), ``n`` (vectors fitted), ``deviation`` (squared length of n times the
    vector less the sum of all, exact), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the whitened components'
    covariance is from the identity, at most).

    Vectors that are NULL, empty or hold NULL give no rows. Those of another length are
    whitened among themselves. A component without variance has a NULL ``whitened``, and
    where nothing varies ``explained`` is NULL too. Repeated rows count and are returned
    each time; other columns are not read. Entries times the number of vectors must stay
    within 64 bits.
    """
    whole = vectors.where(F.forall("vector", lambda x: x.isNotNull())).select("vec_id", "vector")
    fitted = fit(whole, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in _by_length(batch):
                own = fitted[rows.shape[1]]
                white = own.apply(rows)
                count, width = white.shape
                row = pa.array(np.repeat(np.arange(count), width))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                     pa.array(np.full(count * width, own.count)),
                     pa.array(own.deviations(rows), pa.decimal128(38, 0)).take(row),
                     pa.array(white.ravel(), from_pandas=True),
                     pa.array(np.tile(own.explained, count), from_pandas=True),
                     pa.array(np.full(count * width, own.identity_error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained",
                           "identity_error"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(project, f"vec_id {kind}, component int, n bigint, deviation "
                            "decimal(38,0), whitened double, explained double, identity_error double")
