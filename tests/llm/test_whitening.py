"""Whitened components against their definition."""

import numpy as np
import pytest

from genomeframe.llm.whitening import eigenpairs, whiten

SCHEMA = "vec_id bigint, vector array<bigint>, component string"


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [5, 5, 5, 1, 1], [1, 1 + 1e-9, 1 + 2e-9, 0.5, 0],
    [1, 1 + 1e-12, 1 - 1e-13, 1e-8, 2e-8, 0, 0], [0, 0, 0], [7] * 6, np.geomspace(1, 1e-12, 40)])
def test_eigenpairs_of_close_and_equal_values(values):
    values = np.array(sorted(values, reverse=True), np.longdouble)
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    basis = basis.astype(np.longdouble)
    for _ in range(3):
        basis = basis + basis @ (np.eye(len(values)) - basis.T @ basis) / 2
    matrix = basis @ np.diag(values) @ basis.T
    found, vectors = eigenpairs((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
    assert np.abs(vectors @ np.diag(found) @ vectors.T - matrix).max() < 1e-16


def test_components_match_the_definition(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(300, 6)) * [90, 50, 50, 20, 9, 3] @ rng.normal(size=(6, 6)) + 1e6
    rows = np.floor(rows).astype(np.int64)
    odd = [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [], "x")]
    table = spark.createDataFrame(
        [(i, row.tolist(), "x") for i, row in enumerate(rows)] + odd, SCHEMA).repartition(5)
    found = whiten(table, 4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 4 * len(rows) and set(found["n"]) == {300}
    sums = rows.sum(0)
    exact = [sum(int(d) ** 2 for d in 300 * row - sums) for row in rows]
    assert [int(d) for d in found["deviation"][::4]] == exact
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    wanted = (rows - rows.mean(0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    white = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(np.abs(white) - np.abs(wanted)).max() < 1e-8
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:4], values[:-5:-1] / values.sum())


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(None, [3, 3], "x"), (1, [3, 3], "x"), (1, [7], "x")], SCHEMA)
    rows = whiten(same).collect()
    assert len(rows) == 5
    assert all(r.whitened is None and r.explained is None and r.deviation == 0 for r in rows)
    # Equal and doubled rows, one varying entry, extreme counts of components.
    line = spark.createDataFrame([(1, [0, 5], "x"), (1, [0, 5], "x"), (2, [4, 5], "x"), (3, [4, 5], "x")],
                                 SCHEMA)
    rows = sorted(tuple(r)[:2] + (r.deviation, r.whitened) for r in whiten(line).where("component = 1").collect())
    assert rows == [(1, 1, 64, -1.0), (1, 1, 64, -1.0), (2, 1, 64, 1.0), (3, 1, 64, 1.0)]
