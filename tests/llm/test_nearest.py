import numpy as np
import pytest
from pyspark.sql import functions as F

from stridespark.llm.nearest import hilbert_keys, nearest


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_once_and_moves_by_one(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def brute_force(rows: list[tuple], k: int) -> dict[int, list[int]]:
    held = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    held = {i: v for i, v in held.items() if len(v) == 8}
    return {q: sorted((i for i in held if i != q), key=lambda i: (-float((held[q] * held[i]).sum().round(9)), i))[:k] for q in held if q % 20 == 0}


def search(spark, rows: list[tuple], k: int, **options) -> dict[int, list]:
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, code string, place int")
    found = {}
    for r in sorted(nearest(table, F.col("vec_id") % 20 == 0, k, **options).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert all([r.rank for r in rs] == list(range(1, len(rs) + 1)) for rs in found.values())
    return found


def test_few_vectors_with_copies_ties_and_unusable_rows_are_found_exactly(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(200)]
    rows += [(200 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0]) for i in range(100)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [9.0] * 3]
    rows += [(400 + 20 * i, v) for i, v in enumerate(odd)]
    expected = brute_force(rows, 20)
    found = search(spark, rows, 20)
    assert {q: [r.vec_id for r in rs] for q, rs in found.items()} == expected
    vectors = dict(rows)
    assert all(r.score == pytest.approx(np.dot(vectors[r.query_id], vectors[r.vec_id])) for rs in found.values() for r in rs)


def test_fewer_vectors_than_asked_for(spark):
    assert {q: [r.vec_id for r in rs] for q, rs in search(spark, [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, 0.0])], 20).items()} == {0: [2, 1]}
    assert search(spark, [(0, [1.0])], 20) == {}
    assert search(spark, [(0, None)], 20) == {}


def test_narrow_windows_find_the_neighbours_of_clustered_vectors_of_any_length(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 8))
    rows = [(i, (centres[i % 60] * rng.uniform(0.9, 1.1) + rng.normal(size=8) * 0.05).tolist()) for i in range(9_000)]
    expected = brute_force([(i, np.float32(v).tolist()) for i, v in rows], 10)
    found = search(spark, rows, 10, least_window=100)
    hits = sum(len({r.vec_id for r in found[q]} & set(ids)) for q, ids in expected.items())
    assert hits / sum(map(len, expected.values())) >= 0.9
