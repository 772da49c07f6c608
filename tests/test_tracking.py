"""Outliers, tracks, carry rules, agreement with codes and refreshed summaries
against plain Python versions of the same rules."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrykm.operators import kernels
from carrykm.plans import chain, folder, refresh, tracking, weighted

SUMMARY = "dataset_id long, window_id long, prediction int, features array<double>, weight double"


@pytest.fixture(scope="module")
def windows(spark, odd):
    """Per feed: k and the vectors of each window in id order."""
    rows = chain.chain_points(spark, odd).orderBy("dataset_id", "id").collect()
    out = defaultdict(lambda: defaultdict(list))
    for r in rows:
        out[r.dataset_id, r.k][r.window_id].append((r.id, r.features))
    return out


def test_carry_rules_match_numpy(spark, odd, windows):
    want = {}
    for (feed, k), points in windows.items():
        for rule in ("sum", "count", "unit"):
            centres, carried, costs = None, None, []
            for number in sorted(points):
                x = np.array([v for _, v in points[number]])
                w = np.ones(len(x))
                if centres is not None:
                    costs.extend(kernels.nearest(x, centres)[1])
                    x, w = np.vstack([centres, x]), np.append(carried, w)
                centres, weights, _ = kernels.summarize_first(x, w, k)
                labels = Counter(kernels.nearest(x, centres)[0].tolist())
                carried = {"sum": weights, "count": np.array([labels[i] for i in range(len(centres))], float), "unit": np.ones(len(centres))}[rule]
            if costs:
                want[feed, rule] = (len(costs), np.mean(costs))
    got = {(r.dataset_id, r.carry): (r.points, r.mean_cost) for r in tracking.compare_carry_rules(spark, odd).collect()}
    assert got.keys() == want.keys() and len(got) > 3
    for key, (points, cost) in want.items():
        assert got[key][0] == points and math.isclose(got[key][1], cost, rel_tol=1e-9), key


def test_outliers_match_numpy(spark, odd, windows):
    centres = defaultdict(list)
    for r in chain.incremental_kmeans_per_dataset(spark, odd).orderBy("prediction").collect():
        centres[r.dataset_id, r.window_id].append(r.features)
    want = set()
    for (feed, _), points in windows.items():
        for number, rows in points.items():
            if number > 1:
                d = np.sqrt(kernels.nearest(np.array([v for _, v in rows]), np.array(centres[feed, number - 1]))[1])
                if d.min() < d.max():
                    want |= {(feed, rows[i][0]) for i in np.flatnonzero(d > d.mean() + 3 * d.std())}
    got = tracking.flag_outlier_points(spark, odd).collect()
    assert {(r.dataset_id, r.id) for r in got} == want and len(got) == len(want) > 0


def test_tracks_begin_merge_and_end(spark):
    rows = [
        (1, 1, 0, [0.0], 5.0), (1, 1, 1, [1.0], 9.0), (1, 1, 2, [50.0], 1.0),
        (1, 2, 0, [51.0], 1.0), (1, 2, 1, [0.4], 14.0),
        (1, 3, 0, [0.0], 1.0), (1, 3, 1, [52.0], 1.0), (1, 3, 2, [90.0], 1.0),
        (2, 1, 0, [3.0], 1.0),
    ]
    got = tracking.follow_tracks(spark.createDataFrame(rows, SUMMARY)).collect()
    assert {(r.dataset_id, r.window_id, r.prediction): (r.track_window, r.track_prediction, r.parents) for r in got} == {
        (1, 1, 0): (1, 0, 0), (1, 1, 1): (1, 1, 0), (1, 1, 2): (1, 2, 0),
        (1, 2, 0): (1, 2, 1), (1, 2, 1): (1, 1, 2),
        (1, 3, 0): (1, 1, 1), (1, 3, 1): (1, 2, 1), (1, 3, 2): (3, 2, 0),
        (2, 1, 0): (1, 0, 0),
    }


def test_agreement_of_groupings(spark):
    rows = [(1, 0, 5.0)] * 3 + [(1, 0, 6.0), (1, 1, 6.0), (1, 1, 6.0)] + [(2, 0, 1.0)] * 4 + [(3, 0, 1.0)]
    got = {r.dataset_id: r for r in tracking.grouping_agreement(spark.createDataFrame(rows, "dataset_id long, prediction int, code double")).collect()}
    labels = [(p, c) for f, p, c in rows if f == 1]
    same = [[(a[i] == b[i]) for i in (0, 1)] for n, a in enumerate(labels) for b in labels[:n]]
    both, a, b, every = sum(x and y for x, y in same), sum(x for x, _ in same), sum(y for _, y in same), len(same)
    assert math.isclose(got[1].adjusted_rand, (both - a * b / every) / ((a + b) / 2 - a * b / every))
    assert (got[1].points, got[1].codes, got[1].clusters) == (6, 2, 2) and math.isclose(got[1].purity, 5 / 6)
    assert got[2].adjusted_rand is None and got[3].adjusted_rand is None and got[3].purity == 1


def test_codes_stay_in_labelled_feeds(spark, odd):
    labelled = {r.dataset_id for r in spark.read.parquet(f"{odd}/datasets.parquet").where("label_token").collect()}
    got = tracking.cluster_code_agreement(spark, odd).collect()
    assert got and {r.dataset_id for r in got} <= labelled
    assert all(0 < r.purity <= 1 and (r.adjusted_rand is None or r.adjusted_rand <= 1 + 1e-9) for r in got)


def test_refreshed_summaries_equal_a_full_run(spark, odd, tmp_path):
    cut = spark.read.parquet(f"{odd}/input_files.parquet").select(F.percentile_approx(F.unix_timestamp("landed_at"), 0.6)).first()[0]
    time = spark.range(1).select(F.timestamp_seconds(F.lit(cut)).cast("string")).first()[0]
    redone = refresh.refresh_after_late_files(spark, odd, time, str(tmp_path / "out"))
    full = chain.incremental_kmeans_per_dataset(spark, odd)
    after = spark.read.parquet(str(tmp_path / "out" / "after")).select(full.columns)
    assert after.exceptAll(full).isEmpty() and full.exceptAll(after).isEmpty()
    assert redone.where("window_id < first_changed").isEmpty() and 0 < redone.count() < full.count()


def test_text_folder(spark, tmp_path):
    # Made-up points: a bad line, each kind of line end, and a code to drop.
    (tmp_path / "in" / "b").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_bytes(b"1 2 7\r\n3\t4 7\rnot a point\n5 6 7\n")
    (tmp_path / "in" / "b" / "c.txt").write_bytes(b"1 2 7\n9 9 7")
    got = folder.cluster_text_folder(spark, str(tmp_path / "in"), 2, 2, label_token=True, output_dir=str(tmp_path / "out")).collect()
    first, _, _ = x = kernels.summarize_first(np.array([[1.0, 2], [3, 4], [5, 6]]), np.ones(3), 2)
    second = kernels.summarize_first(np.vstack([first, [[1.0, 2], [9, 9]]]), np.append(x[1], [1, 1]), 2)
    want = {(n, int(p)): (c.tolist(), w) for n, s in ((1, x), (2, second)) for c, w, p in zip(*s)}
    assert {(r.window_id, r.prediction): (r.features, r.weight) for r in got} == want
    assert spark.read.parquet(str(tmp_path / "out" / "inputs")).count() == 5 + 2


def test_fit_settings(spark, small):
    fits = weighted.tune_fit_settings(spark, small).collect()
    cost = {(r.dataset_id, r.max_iter, r.init_steps): r.cost for r in fits}
    pts = defaultdict(list)
    for r in weighted.valid(spark, small).collect():
        pts[r.dataset_id].append((r.features, r.weight))
    for r in fits:
        x, w = np.array([v for v, _ in pts[r.dataset_id]]), np.array([v for _, v in pts[r.dataset_id]])
        near = (w * kernels.nearest(x, np.array(r.centers))[1]).sum()
        assert math.isclose(r.cost, near, rel_tol=1e-6, abs_tol=1e-6) and 1 <= r.rounds <= r.max_iter
        assert cost[r.dataset_id, 20, r.init_steps] <= cost[r.dataset_id, 1, r.init_steps] * (1 + 1e-9) + 1e-9
    best = Counter(r.dataset_id for r in fits if r.best)
    assert set(best) == {r.dataset_id for r in fits} and set(best.values()) == {1}
