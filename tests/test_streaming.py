"""Streaming jobs give the same tables however input is cut into micro-batches,
after a stop and restart, and after a replayed micro-batch."""

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrykm.operators.chain import run_chain
from carrykm.plans import streams
from carrykm.streaming.lines import POINTS, QUARANTINE
from carrykm.streaming.state import committed_versions

T0 = dt.datetime(2026, 9, 1)


def _feed(spark, root):
    # Made-up feeds and deliveries for the test.
    spark.createDataFrame(
        [(1, "a", 2, False, 2, 3), (2, "b", None, False, 1, 2)],
        "dataset_id long, dataset string, dims int, label_token boolean, k int, window_size long",
    ).write.parquet(f"{root}/tables/datasets.parquet")
    files = [
        (1, 1, "/l/a/03.txt", T0),
        (2, 1, "/l/a/01.txt", T0 + dt.timedelta(hours=1)),
        (3, 2, "/l/b/01.txt", T0 + dt.timedelta(hours=2)),
        (4, 1, "/l/a/03.txt", T0 + dt.timedelta(hours=3)),  # re-delivery
        (5, 1, "/l/a/02.txt", T0 + dt.timedelta(hours=4)),
        (6, 2, "/l/b/02.txt", T0 + dt.timedelta(hours=5)),
    ]
    spark.createDataFrame(files, "file_id long, dataset_id long, file_path string, landed_at timestamp").write.parquet(
        f"{root}/tables/input_files.parquet"
    )
    rng = np.random.default_rng(5)
    lines = {}
    for fid, ds, _, _ in files:
        n = 7 if ds == 1 else 5
        rows = []
        for i in range(1, n + 1):
            if ds == 2 and fid == 3 and i == 1:
                rows.append((fid, i, "h1 h2 h3"))  # a header line
            else:
                d = 2 if ds == 1 else 3
                rows.append((fid, i, " ".join(f"{v:.3f}" for v in rng.normal(0, 5, d))))
        lines[fid] = rows
    lines[4] = [(4, ln, v) for (_, ln, v) in lines[1]] + [(4, 8, "bad line")]
    lines[5].append((5, 3, lines[5][2][2]))  # a double write
    landing = f"{root}/landing"
    os.makedirs(landing)
    stamp = 1_700_000_000
    for seq, fid in enumerate(sorted(lines, key=lambda f: [x[3] for x in files if x[0] == f][0])):
        part = f"{root}/parts/{fid}"
        spark.createDataFrame(lines[fid], "file_id long, line_no long, value string").coalesce(1).write.parquet(part)
        src = [p for p in os.listdir(part) if p.endswith(".parquet")][0]
        dst = f"{landing}/{seq:04d}.parquet"
        shutil.copyfile(f"{part}/{src}", dst + ".tmp")
        os.utime(dst + ".tmp", (stamp + 10 * seq, stamp + 10 * seq))
        os.rename(dst + ".tmp", dst)
        os.utime(dst, (stamp + 10 * seq, stamp + 10 * seq))
    return landing, f"{root}/tables"


def _rows(df, cols):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark):
    root = tempfile.mkdtemp(prefix="carrykm-stream-")
    return root, *_feed(spark, root)


def test_micro_batch_size_does_not_matter(spark, feed):
    root, landing, tables = feed
    one = streams.run_lines(spark, landing, tables, f"{root}/w1", files_per_trigger=1, chain=True, counts=True)
    all_ = streams.run_lines(spark, landing, tables, f"{root}/w2", files_per_trigger=100, chain=True, counts=True)
    cols = POINTS.fieldNames()
    assert _rows(one.table("points", POINTS), cols) == _rows(all_.table("points", POINTS), cols)
    qcols = QUARANTINE.fieldNames()
    assert _rows(one.table("quarantine", QUARANTINE), qcols) == _rows(all_.table("quarantine", QUARANTINE), qcols)
    pts = one.table("points", POINTS)
    # the re-delivered path counts once, at its first arrival; feed 2 infers d = 3
    assert pts.where("dataset_id = 1").count() == 7 + 7 + 7
    assert pts.where("dataset_id = 2").select(F.size("features").alias("d")).distinct().collect()[0].d == 3
    ids = sorted(r.id for r in pts.where("dataset_id = 1").collect())
    assert ids == list(range(21))


def test_small_files_share_a_micro_batch(spark, feed):
    root, _, tables = feed
    lines = spark.range(1, 61, numPartitions=20).selectExpr("1L AS file_id", "id AS line_no", "concat(id, ' 1.5') AS value")
    lines.write.parquet(f"{root}/small")
    job = streams.run_lines(spark, f"{root}/small", tables, f"{root}/w7")
    assert job.table("points", POINTS).count() == 60
    assert committed_versions(spark, job.path("feeds")) == [0]


def test_restart_and_replay(spark, feed):
    root, landing, tables = feed
    partial = f"{root}/partial"
    os.makedirs(partial)
    files = sorted(os.listdir(landing))
    for f in files[:3]:
        shutil.copy2(f"{landing}/{f}", f"{partial}/{f}")
    work = f"{root}/w3"
    streams.run_lines(spark, partial, tables, work, files_per_trigger=1, chain=True)
    for f in files[3:]:
        shutil.copy2(f"{landing}/{f}", f"{partial}/{f}")
    streams.run_lines(spark, partial, tables, work, files_per_trigger=1, chain=True)
    # forget that the last micro-batch was committed: the next run replays it
    commits = f"{work}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    job = streams.run_lines(spark, partial, tables, work, files_per_trigger=1, chain=True)
    fresh = streams.run_lines(spark, landing, tables, f"{root}/w4", files_per_trigger=2, chain=True)
    cols = POINTS.fieldNames()
    assert _rows(job.table("points", POINTS), cols) == _rows(fresh.table("points", POINTS), cols)


def test_stream_chain_equals_batch_chain(spark, feed):
    root, landing, tables = feed
    out = streams.stream_incremental_kmeans(spark, landing, tables, f"{root}/w5")
    pts = streams.stream_ingest_point_lines(spark, landing, tables, f"{root}/w6")
    want = run_chain(spark, pts, spark.read.parquet(f"{tables}/datasets.parquet"), "first")
    cols = ["dataset_id", "window_id", "prediction"]
    got = {tuple(r[c] for c in cols): (r.features, r.weight) for r in out.collect()}
    exp = {tuple(r[c] for c in cols): (r.features, r.weight) for r in want.collect()}
    assert got.keys() == exp.keys()
    for k in got:
        assert np.allclose(got[k][0], exp[k][0]) and abs(got[k][1] - exp[k][1]) < 1e-9


def test_seen_line_intervals():
    from carrykm.streaming.first_arrival import _contained, merge_intervals

    lo, hi = merge_intervals(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.array([5, 1, 2, 3, 9, 10]))
    assert lo.tolist() == [1, 5, 9] and hi.tolist() == [3, 5, 10]
    lo, hi = merge_intervals(lo, hi, np.array([4, 6, 8]))
    assert lo.tolist() == [1, 8] and hi.tolist() == [6, 10]
    assert _contained(np.array([1, 7]), np.array([3, 9]), np.array([0, 1, 3, 4, 7, 10])).tolist() == [
        False, True, True, False, True, False,
    ]


def test_lines_seen_in_earlier_micro_batches(spark, feed):
    root, landing, tables = feed
    work = f"{root}/w8"
    job = streams.run_lines(spark, landing, tables, work, files_per_trigger=1)
    versions = committed_versions(spark, job.path("seen"))
    assert versions == committed_versions(spark, job.path("feeds")) == list(range(6))
    seen = {row.file_path: row for row in spark.read.parquet(f"{work}/seen/batch_id=3").collect()}
    # the fourth delivery repeats lines 1 to 7 of its path and adds line 8
    assert (seen["/l/a/03.txt"].lo, seen["/l/a/03.txt"].hi) == ([1], [8])
    assert sorted(seen["/l/a/03.txt"].again) == list(range(1, 8))
    assert (seen["/l/b/01.txt"].lo, seen["/l/b/01.txt"].hi, seen["/l/b/01.txt"].again) == ([1], [5], [])
    # no shuffle partition opens a state store, whose fixed cost small micro-batches would pay
    assert not os.path.exists(f"{work}/_checkpoint/state")
