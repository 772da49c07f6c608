"""Reports against brute-force NumPy/pandas versions of their definitions."""

import math

import numpy as np
import pandas as pd
import pytest

from carrykm.operators import reports
from carrykm.plans import chain, latest, lines, weighted


def brute_silhouette(x, w, lab):
    keep = w > 0
    x, w, lab = x[keep], w[keep], lab[keep]
    clusters = sorted(set(lab.tolist()))
    if len(clusters) < 2:
        return len(clusters), None
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = np.zeros(len(x))
    for i in range(len(x)):
        avg = {c: (d2[i, lab == c] * w[lab == c]).sum() / w[lab == c].sum() for c in clusters}
        a = avg[lab[i]]
        b = min(v for c, v in avg.items() if c != lab[i])
        if (lab == lab[i]).sum() == 1 or max(a, b) == 0:
            s[i] = 0.0
        else:
            s[i] = (b - a) / max(a, b)
    return len(clusters), float((s * w).sum() / w.sum())


def test_silhouette_matches_pairs(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(0, 1, (12, 3)), rng.normal(6, 1, (9, 3)), [[20.0, 20.0, 20.0]]])
    w = rng.integers(0, 4, len(x)).astype(float)
    w[-1] = 2.0  # a cluster with a single point
    lab = np.array([0] * 12 + [1] * 9 + [2])
    rows = [(1, int(l), [float(v) for v in p], float(ww)) for p, ww, l in zip(x, w, lab)]
    df = spark.createDataFrame(rows, "dataset_id long, prediction int, features array<double>, weight double")
    got = reports.silhouette(df, ["dataset_id"]).collect()[0]
    n, want = brute_silhouette(x, w, lab)
    assert got.clusters == n
    assert math.isclose(got.silhouette, want, rel_tol=1e-9, abs_tol=1e-12)


def test_cluster_silhouette_on_tables(spark, small):
    asg = latest.assignments(spark, small).select("dataset_id", "prediction", "features", "weight").toPandas()
    got = {r.dataset_id: r for r in latest.cluster_silhouette(spark, small).collect()}
    assert set(got) == set(asg.dataset_id.unique())
    for f, g in asg.groupby("dataset_id"):
        n, want = brute_silhouette(np.stack(g.features.map(np.asarray)), g.weight.to_numpy(), g.prediction.to_numpy())
        assert got[f].clusters == n
        if want is None:
            assert got[f].silhouette is None
        else:
            assert math.isclose(got[f].silhouette, want, rel_tol=1e-7, abs_tol=1e-9)


def test_distance_report_margins(spark, odd):
    rep = latest.distance_report_latest_centers(spark, odd).toPandas()
    cen = latest.latest_centres(spark, odd).toPandas()
    ks = spark.read.parquet(f"{odd}/datasets.parquet").toPandas().set_index("dataset_id").k
    centres = {(r.dataset_id, r.prediction): np.asarray(r.features) for r in cen.itertuples()}
    mins = rep.groupby(["dataset_id", "prediction"]).dist.min()
    for r in rep.sample(min(len(rep), 400), random_state=1).itertuples():
        assert math.isclose(r.min_dist, mins[(r.dataset_id, r.prediction)], abs_tol=1e-9)
        assert r.dist >= r.min_dist >= 0
        assert len(r.margins) == ks[r.dataset_id]
        for j, m in enumerate(r.margins):
            c = centres.get((r.dataset_id, j))
            if j == r.prediction:
                assert m == 0
            elif c is None:
                assert m is None or (isinstance(m, float) and math.isnan(m))
            else:
                want = float(np.sqrt(((np.asarray(r.features) - c) ** 2).sum())) - r.min_dist
                assert math.isclose(m, want, rel_tol=1e-9, abs_tol=1e-7) and m >= -1e-9


def test_center_margins_equal_report_margins(spark, odd):
    got = latest.center_margins(spark, odd).toPandas().set_index("point_id")
    rep = latest.distance_report_latest_centers(spark, odd).toPandas().set_index("point_id")
    assert sorted(got.index) == sorted(rep.index)
    for pid, r in rep.iterrows():
        g = got.loc[pid]
        assert g.prediction == r.prediction and len(g.margins) == len(r.margins)
        for a, b in zip(g.margins, r.margins):
            if b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None or (isinstance(a, float) and math.isnan(a))
            else:
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_feature_stats_and_quantiles(spark, small):
    asg = latest.assignments(spark, small).select("dataset_id", "prediction", "features", "weight", "dist").toPandas()
    stats = {(r.dataset_id, r.prediction): r for r in latest.cluster_feature_stats(spark, small).collect()}
    quant = {(r.dataset_id, r.prediction): r for r in latest.approx_dist_quantiles(spark, small).collect()}
    for key, g in asg.groupby(["dataset_id", "prediction"]):
        x = np.stack(g.features.map(np.asarray))
        w = g.weight.to_numpy()
        s = stats[key]
        assert s.points == len(g)
        assert np.allclose(s.min_coords, x.min(0)) and np.allclose(s.max_coords, x.max(0))
        if w.sum() > 0:
            assert np.allclose(s.mean_coords, (x * w[:, None]).sum(0) / w.sum())
        d = np.sort(g.dist.to_numpy())
        n = len(d)
        q = quant[key]
        for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, dv in enumerate(d) if dv == v]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_within_five_percent(spark, small):
    clean = weighted.clean(spark, small).select("dataset_id", "features").toPandas()
    exact = clean.assign(key=clean.features.map(lambda v: tuple(float(a) + 0.0 for a in v))).groupby("dataset_id").key.nunique()
    for r in weighted.approx_distinct_points(spark, small).collect():
        assert abs(r.approx_distinct - exact[r.dataset_id]) <= 0.05 * exact[r.dataset_id]
        assert r.approx_distinct <= r.records


def test_window_reports_against_chain(spark, small):
    pts = chain.chain_points(spark, small)
    summ = chain.deterministic_chain(spark, small, pts)
    rep = chain.distance_reports(spark, small, pts, summ).toPandas()
    s = summ.toPandas()
    p = pts.toPandas()
    for (f, wid), g in rep.groupby(["dataset_id", "window_id"]):
        cur = s[(s.dataset_id == f) & (s.window_id == wid)].sort_values("prediction")
        prev = s[(s.dataset_id == f) & (s.window_id == wid - 1)]
        assert (g.id.notna()).sum() == ((p.dataset_id == f) & (p.window_id == wid)).sum()
        assert (g.id.isna()).sum() == len(prev)
        c = np.stack(cur.features.map(np.asarray))
        x = np.stack(g.features.map(np.asarray))
        d2 = ((x[:, None, :] - c[None]) ** 2).sum(-1)
        assert (cur.prediction.to_numpy()[d2.argmin(1)] == g.prediction.to_numpy()).all()
        assert np.allclose(np.sqrt(d2.min(1)), g.dist.to_numpy())
    trend = chain.window_cost_trend(spark, small)
    assert "margins" not in trend._jdf.queryExecution().toString()  # k numbers a row that a cost does not need
    trend = trend.toPandas()
    rep["c"] = rep.input_weight * rep.dist ** 2
    want = rep.groupby(["dataset_id", "window_id"]).c.sum()
    for r in trend.itertuples():
        assert math.isclose(r.cost, want[(r.dataset_id, r.window_id)], rel_tol=1e-9, abs_tol=1e-9)


def test_density_grid_counts_all_points(spark, small):
    grid = lines.point_density_grid(spark, small).toPandas()
    pts = lines.points(spark, small).toPandas()
    pts = pts[pts.features.map(len) >= 2]
    assert grid.groupby("dataset_id").points.sum().to_dict() == pts.groupby("dataset_id").size().to_dict()
    assert grid.cx.between(0, 99).all() and grid.cy.between(0, 99).all()


def plain(values):
    """Rows as sorted tuples, vectors as tuples."""
    return sorted((tuple(tuple(v) if isinstance(v, (list, np.ndarray)) else v for v in row) for row in values), key=repr)


def test_one_window_equals_filtering_all_points(spark, odd):
    pts = lines.points(spark, odd).collect()
    for n in (1, 2):
        want = [(p.dataset_id, p.id, p.features, p.weight) for p in pts if p.window_id == n]
        assert want and plain(lines.select_window(spark, odd, n).collect()) == plain(want)


def test_next_input_is_saved_centres_and_next_window(spark, odd):
    state = latest.latest_centres(spark, odd).collect()
    covered = {row.dataset_id: row.window_id for row in state}
    want = [(row.dataset_id, None, row.prediction, row.features, row.weight) for row in state]
    new = [(p.dataset_id, p.id, None, p.features, 1.0) for p in lines.points(spark, odd).collect() if p.window_id == covered.get(p.dataset_id, -1) + 1]
    assert want and new
    assert plain(latest.merge_with_summary(spark, odd).collect()) == plain(want + new)


def test_resume_starts_after_saved_state(spark, odd):
    covered = {row.dataset_id: row.window_id for row in latest.latest_centres(spark, odd).collect()}
    later = {(p.dataset_id, p.window_id) for p in lines.points(spark, odd).collect() if p.window_id > covered.get(p.dataset_id, 0)}
    found = {(row.dataset_id, row.window_id) for row in latest.resume_incremental_kmeans(spark, odd).collect()}
    assert found and found == later


def test_plot_layers_hold_the_first_two_coordinates(spark, small):
    pts, sums = lines.points(spark, small).collect(), chain.incremental_kmeans_per_dataset(spark, small).collect()
    windows = {(p.dataset_id, p.window_id) for p in pts}
    want = [(p.dataset_id, p.window_id, "points", *p.features[:2], 1.0) for p in pts if len(p.features) > 1]
    for row in sums:
        if len(row.features) > 1:
            want.append((row.dataset_id, row.window_id, "centres", *row.features[:2], row.weight))
            if (row.dataset_id, row.window_id + 1) in windows:
                want.append((row.dataset_id, row.window_id + 1, "previous", *row.features[:2], row.weight))
    assert plain(chain.window_plot_layers(spark, small).collect()) == plain(want)
    coordinates = [(row.dataset_id, row.window_id, row.prediction, dim, value, row.weight) for row in sums for dim, value in enumerate(row.features)]
    assert plain(chain.summary_coordinates_long(spark, small).collect()) == plain(coordinates)


@pytest.mark.parametrize("name", ["center_drift", "window_silhouette_trend"])
def test_chain_reports_run(spark, small, name):
    df = getattr(chain, name)(spark, small)
    assert df.count() >= 0
    pd.DataFrame(df.collect())


def test_window_report_margins(spark, small):
    rep = chain.window_distance_reports(spark, small).toPandas()
    sums = chain.incremental_kmeans_per_dataset(spark, small).toPandas()
    ks = spark.read.parquet(f"{small}/datasets.parquet").toPandas().set_index("dataset_id").k
    centres = {(r.dataset_id, r.window_id, r.prediction): np.asarray(r.features) for r in sums.itertuples()}
    mins = rep.groupby(["dataset_id", "window_id", "prediction"]).dist.min()
    assert len(rep) > 0
    for r in rep.itertuples():
        assert math.isclose(r.min_dist, mins[(r.dataset_id, r.window_id, r.prediction)], abs_tol=1e-9)
        assert len(r.margins) == ks[r.dataset_id]
        for j, m in enumerate(r.margins):
            c = centres.get((r.dataset_id, r.window_id, j))
            if j == r.prediction:
                assert m == 0
            elif c is None:
                assert m is None or (isinstance(m, float) and math.isnan(m))
            else:
                want = float(np.sqrt(((np.asarray(r.features) - c) ** 2).sum())) - r.min_dist
                assert math.isclose(m, want, rel_tol=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_window_feature_stats_match_report_rows(spark, which, request):
    d = request.getfixturevalue(which)
    rep = chain.window_distance_reports(spark, d).select(
        "dataset_id", "window_id", "prediction", "features", "input_weight"
    ).toPandas()
    got = {
        (r.dataset_id, r.window_id, r.prediction): r
        for r in chain.window_feature_stats(spark, d).collect()
    }
    groups = rep.groupby(["dataset_id", "window_id", "prediction"])
    assert set(got) == set(groups.groups)
    for key, g in groups:
        r = got[key]
        x = np.stack(g.features.to_numpy())
        w = g.input_weight.to_numpy()
        assert r.points == len(g) and math.isclose(r.total_weight, w.sum(), rel_tol=1e-12)
        assert np.array_equal(r.min_coords, x.min(axis=0)) and np.array_equal(r.max_coords, x.max(axis=0))
        if w.sum() > 0:
            mean = (x * w[:, None]).sum(axis=0) / w.sum()
            assert np.allclose(r.mean_coords, mean, rtol=1e-9, atol=1e-9)
            assert all(lo - 1e-9 <= m <= hi + 1e-9 for lo, m, hi in zip(r.min_coords, r.mean_coords, r.max_coords))
        else:
            assert all(m is None for m in r.mean_coords)


def test_window_silhouette_trend_matches_brute_force(spark, small):
    rep = chain.window_distance_reports(spark, small).toPandas()
    got = {(r.dataset_id, r.window_id): r for r in chain.window_silhouette_trend(spark, small).collect()}
    groups = rep.groupby(["dataset_id", "window_id"])
    assert set(got) == set(groups.groups)
    for key, g in groups:
        n, want = brute_silhouette(
            np.stack(g.features.map(np.asarray)), g.input_weight.to_numpy(), g.prediction.to_numpy()
        )
        assert got[key].clusters == n
        if want is None:
            assert got[key].silhouette is None
        else:
            assert math.isclose(got[key].silhouette, want, rel_tol=1e-7, abs_tol=1e-9)


def test_center_drift_matches_brute_force(spark, small):
    summ = chain.incremental_kmeans_per_dataset(spark, small).toPandas()
    got = {(r.dataset_id, r.window_id, r.prediction): r for r in chain.center_drift(spark, small).collect()}
    want = {}
    for (f, n), g in summ.groupby(["dataset_id", "window_id"]):
        prev = summ[(summ.dataset_id == f) & (summ.window_id == n - 1)].sort_values("prediction")
        if n < 2 or prev.empty:
            continue
        pc = np.stack(prev.features.map(np.asarray))
        for r in g.itertuples():
            d = np.sqrt(((pc - np.asarray(r.features)) ** 2).sum(axis=1))
            j = int(np.argmin(d))
            want[(f, n, r.prediction)] = (int(prev.prediction.iloc[j]), d[j], r.weight - prev.weight.iloc[j])
    assert set(got) == set(want) and len(want) > 0
    for key, (m, shift, dw) in want.items():
        r = got[key]
        assert r.matched_prediction == m
        assert math.isclose(r.shift, shift, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.weight_change, dw, rel_tol=1e-9, abs_tol=1e-9)
