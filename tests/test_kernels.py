"""Hand-checkable cases for the per-window summary rule and the chain."""

import numpy as np
import pytest

from carrykm.operators import kernels
from carrykm.operators.chain import RULE_FIRST, run_chain

TWO_WINDOWS = [(0, 0), (10, 0), (0, 2), (10, 2), (3, 1), (13, 1), (13, 4), (1, 5)]


def test_first_distinct_treats_negative_zero_as_zero():
    x = np.array([[0.0, 1.0], [-0.0, 1.0], [2.0, 2.0]])
    assert list(kernels.first_distinct(x, 5)) == [0, 2]


def test_final_reassignment_decides_weights():
    x = np.array([[0.0], [2.0], [3.0], [13.0]])
    centres, weights, preds = kernels.summarize_first(x, np.ones(4), 2)
    # seeds 0 and 2 move to 0 (just itself) and (2+3+13)/3 = 6
    assert np.allclose(centres[:, 0], [0.0, 6.0])
    # the point 3 is equally far from 0 and 6, and goes to the lower centre
    assert weights.tolist() == [3.0, 1.0]
    assert preds.tolist() == [0, 1]


def test_empty_and_single_centre():
    c, w, p = kernels.summarize_first(np.zeros((0, 2)), np.zeros(0), 3)
    assert len(c) == 0
    c, w, p = kernels.summarize_first(np.array([[1.0, 1.0], [3.0, 3.0]]), np.array([1.0, 3.0]), 1)
    assert np.allclose(c, [[2.5, 2.5]]) and w.tolist() == [4.0]


def test_zero_weight_seed_stays_and_is_dropped():
    x = np.array([[0.0], [10.0]])
    c, w, p = kernels.summarize_first(x, np.array([1.0, 0.0]), 2)
    assert p.tolist() == [0] and w.tolist() == [1.0]


def test_parallel_seeds_are_distinct_points():
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (40, 2)), rng.normal(10, 1, (40, 2)), [[0.5, 0.5]] * 5])
    w = np.ones(len(x))
    seeds = kernels.parallel_seeds(x, w, 4, np.random.default_rng(1))
    assert len(seeds) == 4
    assert len(kernels.first_distinct(seeds, 10)) == 4
    for s in seeds:
        assert np.any(np.all(x == s, axis=1))


def test_parallel_seeds_with_few_distinct_vectors():
    x = np.array([[1.0, 1.0]] * 5 + [[2.0, 2.0]] * 3)
    seeds = kernels.parallel_seeds(x, np.ones(8), 5, np.random.default_rng(0))
    assert len(seeds) == 2


def _chain_rows(spark, points, k, window_size, windows):
    rows = [(0, i, windows[i], [float(v) for v in p], 1.0) for i, p in enumerate(points)]
    pts = spark.createDataFrame(rows, "dataset_id long, id long, window_id long, features array<double>, weight double")
    feeds = spark.createDataFrame([(0, k, window_size)], "dataset_id long, k int, window_size long")
    return pts, feeds


@pytest.mark.parametrize("max_block_bytes", [1 << 26, 250])
def test_two_window_chain_carries_summed_weights(spark, max_block_bytes):
    pts, feeds = _chain_rows(spark, TWO_WINDOWS, 2, 4, [1, 1, 1, 1, 2, 2, 2, 2])
    out = run_chain(spark, pts, feeds, RULE_FIRST, max_block_bytes=max_block_bytes)
    got = {(r.window_id, r.prediction): (tuple(r.features), r.weight) for r in out.collect()}
    assert got[(1, 0)] == ((0.0, 1.0), 2.0)
    assert got[(1, 1)] == ((10.0, 1.0), 2.0)
    assert np.allclose(got[(2, 0)][0], (1.0, 2.0)) and got[(2, 0)][1] == 4.0
    assert np.allclose(got[(2, 1)][0], (11.5, 1.75)) and got[(2, 1)][1] == 4.0


def test_chain_with_initial_state(spark):
    pts, feeds = _chain_rows(spark, TWO_WINDOWS[4:], 2, 4, [2, 2, 2, 2])
    state = spark.createDataFrame(
        [(0, 1, 0, [0.0, 1.0], 2.0), (0, 1, 1, [10.0, 1.0], 2.0)],
        "dataset_id long, window_id long, prediction int, features array<double>, weight double",
    )
    out = run_chain(spark, pts, feeds, RULE_FIRST, initial_state=state)
    got = {r.prediction: (tuple(r.features), r.weight) for r in out.collect()}
    assert np.allclose(got[0][0], (1.0, 2.0)) and got[0][1] == 4.0
    assert np.allclose(got[1][0], (11.5, 1.75)) and got[1][1] == 4.0


def test_chain_block_is_not_copied():
    """Windows are taken from a feed's block one by one."""
    import tracemalloc

    import pyarrow as pa

    from carrykm.operators import chain

    n, dims = 400_000, 8
    values = np.random.default_rng(0).normal(size=n * dims)
    features = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * dims, pa.int32()), pa.array(values))
    ids = np.arange(n)
    points = pa.table({"dataset_id": np.ones(n, int), "id": ids, "window_id": ids // 1000 + 1, "features": features, "weight": np.ones(n), "k": np.full(n, 3)})
    tracemalloc.start()
    found = sum(batch.num_rows for batch in chain._chain_rows(RULE_FIRST, 42)(iter(points.to_batches(10_000))))
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 1200 and used < values.nbytes / 8


@pytest.mark.parametrize("size", [1, 3, 100])
def test_chain_does_not_depend_on_batches(size):
    """Batches may cut a window, and hold several feeds of different dimensions."""
    import pyarrow as pa

    from carrykm.operators import chain

    rows = [(1, None, 0, [5.0, 5.0], 3.0, None)]
    rows += [(1, 4 + i // 4, i, [float(v) for v in p], 1.0, 2) for i, p in enumerate(TWO_WINDOWS)]
    rows += [(2, None, 0, [1.0], 1.0, None), (3, 1, 0, [7.0, 7.0, 7.0], 1.0, 2)]
    kinds = {"dataset_id": pa.int64(), "window_id": pa.int64(), "id": pa.int64(), "features": pa.list_(pa.float64()), "weight": pa.float64(), "k": pa.int32()}
    table = pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))
    found = pa.Table.from_batches(chain._chain_rows(RULE_FIRST, 42)(iter(table.to_batches(size)))).to_pylist()
    totals = {}
    for row in found:
        key = row["dataset_id"], row["window_id"], len(row["features"])
        totals[key] = totals.get(key, 0) + row["weight"]
    assert totals == {(1, 4, 2): 7.0, (1, 5, 2): 11.0, (3, 1, 3): 1.0}
