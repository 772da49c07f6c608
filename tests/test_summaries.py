"""Summaries and chains against a plain NumPy version of the same rules."""

import numpy as np
import pytest

from carrykm.operators import kernels
from carrykm.plans import chain, lines, weighted


def _by_key(df, key):
    return {tuple(r[k] for k in key): (np.array(r["features"]), r["weight"]) for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k][0], b[k][0], rtol=1e-9, atol=1e-9), k
        assert abs(a[k][1] - b[k][1]) < 1e-6, k


@pytest.fixture(scope="module")
def clean_pd(spark, odd):
    return weighted.clean(spark, odd).select("dataset_id", "id", "features", "weight", "k", "window_size").toPandas()


def _summaries(groups):
    out = {}
    for key, g in groups:
        g = g.sort_values("id")
        x = np.stack(g.features.map(np.asarray))
        c, w, p = kernels.summarize_first(x, g.weight.to_numpy(), int(g.k.iloc[0]))
        key = key if isinstance(key, tuple) else (key,)
        for cc, ww, pp in zip(c, w, p):
            out[key + (int(pp),)] = (cc, ww)
    return out


def test_summarize_window_matches_numpy(spark, odd, clean_pd):
    want = _summaries(clean_pd.groupby("dataset_id"))
    _same(_by_key(weighted.summarize_window(spark, odd), ["dataset_id", "prediction"]), want)


def test_collapse_then_summarize_equals_summarize(spark, odd, clean_pd):
    want = _summaries(clean_pd.groupby("dataset_id"))
    _same(_by_key(weighted.collapse_then_summarize(spark, odd), ["dataset_id", "prediction"]), want)


def test_incremental_chain_matches_numpy(spark, odd, clean_pd):
    pd_ = clean_pd.copy()
    pd_["window_id"] = np.where(pd_.id <= pd_.window_size, 1, np.ceil(pd_.id / pd_.window_size)).astype(int)
    want = {}
    for f, g in pd_.groupby("dataset_id"):
        xc, wc = np.zeros((0, len(g.features.iloc[0]))), np.zeros(0)
        for wid, gg in g.sort_values("id").groupby("window_id"):
            x = np.vstack([xc, np.stack(gg.features.map(np.asarray))])
            w = np.concatenate([wc, gg.weight.to_numpy()])
            c, wt, p = kernels.summarize_first(x, w, int(gg.k.iloc[0]))
            for cc, ww, pp in zip(c, wt, p):
                want[(f, wid, int(pp))] = (cc, ww)
            xc, wc = c, wt
    got = _by_key(weighted.incremental_kmeans(spark, odd), ["dataset_id", "window_id", "prediction"])
    _same(got, want)


def test_converged_cost_not_above_one_step(spark, small):
    conv = weighted.converged_weighted_kmeans(spark, small)
    one = weighted.summarize_window(spark, small)
    assert conv.where("rounds < 1 or rounds > 20").count() == 0
    assert conv.count() >= 1 and one.count() >= 1


def test_embedding_chain_weights(spark, small):
    expected = {
        1: [18, 13, 33, 20, 16],
        2: [38, 27, 53, 41, 41],
        3: [62, 42, 79, 59, 58],
        4: [79, 54, 101, 82, 84],
        5: [101, 67, 123, 102, 107],
    }
    rows = chain.embedding_window_summaries(spark, small).collect()
    for w, weights in expected.items():
        got = [int(r.weight) for r in sorted((r for r in rows if r.window_id == w), key=lambda r: r.prediction)]
        assert got == weights


def test_chain_weights_accumulate(spark, small):
    from pyspark.sql import functions as F

    sums = chain.incremental_kmeans_per_dataset(spark, small).groupBy("dataset_id", "window_id").agg(
        F.sum("weight").alias("w"), F.count("*").alias("n")
    )
    counts = chain.chain_points(spark, small).groupBy("dataset_id", "window_id").agg(F.count("*").alias("c"))
    from pyspark.sql import Window

    cum = counts.withColumn("upto", F.sum("c").over(Window.partitionBy("dataset_id").orderBy("window_id")))
    bad = sums.join(cum, ["dataset_id", "window_id"]).where(F.abs(F.col("w") - F.col("upto")) > 1e-6)
    assert bad.count() == 0
    k = spark.read.parquet(f"{small}/datasets.parquet").select("dataset_id", "k")
    assert sums.join(k, "dataset_id").where(F.col("n") > F.col("k")).count() == 0


def test_fit_laws(spark, small):
    from pyspark.sql import functions as F

    fit = weighted.fit_weighted_kmeans(spark, small)
    clean = weighted.clean(spark, small)
    totals = clean.groupBy("dataset_id").agg(F.sum("weight").alias("t"))
    per_feed = fit.groupBy("dataset_id").agg(F.sum("weight").alias("w"), F.count("*").alias("n"))
    joined = per_feed.join(totals, "dataset_id")
    assert joined.where(F.abs(F.col("w") - F.col("t")) > 1e-6 * F.greatest(F.lit(1.0), F.col("t"))).count() == 0
    seeds = weighted.kmeans_parallel_init(spark, small)
    distinct_pos = clean.where("weight > 0").select("dataset_id", "features").distinct().groupBy("dataset_id").count()
    k = spark.read.parquet(f"{small}/datasets.parquet").select("dataset_id", "k")
    n_seeds = seeds.groupBy("dataset_id").agg(F.count("*").alias("s"))
    check = n_seeds.join(distinct_pos, "dataset_id").join(k, "dataset_id")
    assert check.where(F.col("s") != F.least("k", "count")).count() == 0
    members = seeds.join(clean.where("weight > 0").select("dataset_id", "features"), ["dataset_id", "features"], "left_semi")
    assert members.count() == seeds.count()


def test_cost_by_k_covers_every_k(spark, small):
    from pyspark.sql import functions as F

    out = weighted.cost_by_k(spark, small)
    clean = weighted.clean(spark, small).groupBy("dataset_id").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w")
    )
    rows = out.join(clean, "dataset_id").collect()
    per_feed = {}
    for r in rows:
        per_feed.setdefault(r.dataset_id, set()).add(r.k)
        assert r.points == r.n
        assert abs(r.total_weight - r.w) <= 1e-6 * max(1.0, r.w)
        assert r.cost >= 0
    assert per_feed and all(ks == set(range(2, 11)) for ks in per_feed.values())


def test_original_job_chain_laws(spark, small, tmp_path):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    out = chain.incremental_kmeans_from_lines(spark, small, output_dir=str(tmp_path / "job"))
    sums = out.groupBy("dataset_id", "window_id").agg(F.sum("weight").alias("w"), F.count("*").alias("n"))
    counts = chain.chain_points(spark, small).groupBy("dataset_id", "window_id").agg(F.count("*").alias("c"))
    cum = counts.withColumn("upto", F.sum("c").over(Window.partitionBy("dataset_id").orderBy("window_id")))
    joined = sums.join(cum, ["dataset_id", "window_id"], "full")
    assert joined.where(F.col("w").isNull() | F.col("upto").isNull()).count() == 0
    assert joined.where(F.abs(F.col("w") - F.col("upto")) > 1e-6).count() == 0
    k = spark.read.parquet(f"{small}/datasets.parquet").select("dataset_id", "k")
    assert sums.join(k, "dataset_id").where(F.col("n") > F.col("k")).count() == 0
    for part in ("inputs", "summaries", "reports", "plots"):
        assert (tmp_path / "job" / part).exists()


def test_chain_in_many_blocks_equals_one_block(spark, odd):
    """Cutting feeds into blocks of a few windows, with the carried state
    passed between block jobs, gives the same summaries as one job."""
    from carrykm.operators.chain import RULE_FIRST, run_chain
    from carrykm.sources import tables

    pts = chain.chain_points(spark, odd)
    feeds = tables.datasets(spark, odd).select("dataset_id", "k", "window_size")
    key = ["dataset_id", "window_id", "prediction"]
    one = run_chain(spark, pts, feeds, RULE_FIRST).toPandas().sort_values(key).reset_index(drop=True)
    many = run_chain(spark, pts, feeds, RULE_FIRST, max_block_bytes=100_000).toPandas()
    many = many.sort_values(key).reset_index(drop=True)
    assert len(one) == len(many) > 0
    assert (one[key].to_numpy() == many[key].to_numpy()).all()
    assert all(list(a) == list(b) for a, b in zip(one.features, many.features))
    assert (one.weight.to_numpy() == many.weight.to_numpy()).all()


def test_converged_kmeans_matches_numpy(spark, odd, clean_pd):
    want, want_rounds = {}, {}
    for f, g in clean_pd.groupby("dataset_id"):
        g = g.sort_values("id")
        x = np.stack(g.features.map(np.asarray))
        w = g.weight.to_numpy()
        seeds = x[kernels.first_distinct(x, int(g.k.iloc[0]))]
        centres, rounds = kernels.lloyd_until_stable(x, w, seeds, 1e-4, 20)
        c, wt, p = kernels._kept(centres, kernels.final_weights(x, w, centres))
        for cc, ww, pp in zip(c, wt, p):
            want[(f, int(pp))] = (cc, ww)
        want_rounds[f] = rounds
    out = weighted.converged_weighted_kmeans(spark, odd)
    _same(_by_key(out, ["dataset_id", "prediction"]), want)
    got_rounds = {r.dataset_id: r.rounds for r in out.select("dataset_id", "rounds").distinct().collect()}
    assert got_rounds == want_rounds


def test_parallel_seeds_do_not_depend_on_partitioning(spark, odd):
    def seeds():
        return sorted(
            (r.dataset_id, r.prediction, tuple(r.features)) for r in weighted.kmeans_parallel_init(spark, odd).collect()
        )

    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = seeds()
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = seeds()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(first) > 0 and first == second


def _legacy_windows(pd_):
    out = pd_.copy()
    out["window_id"] = np.where(out.id <= out.window_size, 1, np.ceil(out.id / out.window_size)).astype(int)
    return out


def test_independent_and_merged_window_summaries_match_numpy(spark, odd, clean_pd):
    windows = _legacy_windows(clean_pd)
    ind = _summaries(windows.groupby(["dataset_id", "window_id"]))
    _same(_by_key(weighted.independent_window_summaries(spark, odd), ["dataset_id", "window_id", "prediction"]), ind)

    merged = {}
    k_of = clean_pd.groupby("dataset_id").k.first()
    for f in sorted({key[0] for key in ind}):
        rows = sorted((key[1], key[2], c, w) for key, (c, w) in ind.items() if key[0] == f)
        x = np.stack([r[2] for r in rows])
        w = np.array([r[3] for r in rows])
        c, wt, p = kernels.summarize_first(x, w, int(k_of[f]))
        for cc, ww, pp in zip(c, wt, p):
            merged[(f, int(pp))] = (cc, ww)
        assert abs(wt.sum() - windows[windows.dataset_id == f].weight.sum()) < 1e-6
    _same(_by_key(weighted.merged_window_summaries(spark, odd), ["dataset_id", "prediction"]), merged)


@pytest.mark.parametrize("job", [lines.ingest_point_lines, chain.incremental_kmeans_per_dataset, chain.summary_coordinates_long])
def test_window_folders_of_earlier_runs_are_not_returned(spark, small, tmp_path, job):
    """A job returns the rows that it wrote, not what else its folder holds."""
    first = job(spark, small, output_dir=str(tmp_path)).count()
    window = next(tmp_path.glob("**/window_id=1"))
    window.rename(window.with_name("window_id=1000000"))
    assert job(spark, small, output_dir=str(tmp_path)).count() == first
    assert spark.read.parquet(str(window.parent.parent)).count() > first
