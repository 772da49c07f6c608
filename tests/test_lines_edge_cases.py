"""Tokenizing and numbering on small hand-built feeds with odd lines."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carrykm.operators.numbering import gapless_ids
from carrykm.plans import lines
from carrykm.sources.text import read_point_lines

T0 = dt.datetime(2026, 9, 1, 0, 0, 0)

# Made-up feeds and lines for the test: feed 1 has two coordinates, feed 2
# ends each line with a producer code, feed 3 declares no dimension.
DATASETS = [
    (1, "a", 2, False, 2, 3),
    (2, "b", 2, True, 2, 3),
    (3, "c", None, False, 2, 3),
]
FILES = [
    (10, 1, "/landing/a/f1.txt", T0),
    (11, 1, "/landing/a/f2.txt", T0 + dt.timedelta(hours=1)),
    (12, 1, "/landing/a/f1.txt", T0 + dt.timedelta(hours=2)),  # re-delivery of f1
    (20, 2, "/landing/b/f1.txt", T0),
    (30, 3, "/landing/c/f1.txt", T0),
]
LINES = [
    (10, 1, "1.5 2.5 "),
    (10, 2, "1.5\t2.5\r"),
    (10, 3, "  -3 +4e2  "),
    (10, 4, "NaN 1"),
    (10, 5, "1,5 2"),
    (10, 6, ""),
    (10, 7, "1 2 3"),
    (10, 8, "−3.25 1"),
    (10, 8, "−3.25 1"),  # a double write
    (10, 9, "0x1F 2"),
    (10, 10, "# comment"),
    (10, 11, ".5 5."),
    (10, 12, "1e400 1"),
    (12, 1, "1.5 2.5 "),
    (12, 13, "7 8"),
    (11, 1, "9 9"),
    (20, 1, "1 2 7"),
    (20, 2, "1 2"),
    (20, 3, "3"),
    (30, 1, "x y"),
    (30, 2, "4 5 6"),
    (30, 3, "4 5"),
]


@pytest.fixture(scope="module")
def feed_dir(spark):
    root = tempfile.mkdtemp(prefix="carrykm-lines-")
    spark.createDataFrame(
        DATASETS, "dataset_id long, dataset string, dims int, label_token boolean, k int, window_size long"
    ).withColumn("notes", F.lit(None).cast("string")).withColumn("created_at", F.lit(T0)).write.parquet(
        f"{root}/datasets.parquet"
    )
    spark.createDataFrame(FILES, "file_id long, dataset_id long, file_path string, landed_at timestamp").withColumn(
        "size_bytes", F.lit(None).cast("long")
    ).withColumn("created_at", F.col("landed_at")).write.parquet(f"{root}/input_files.parquet")
    spark.createDataFrame(LINES, "file_id long, line_no long, value string").write.parquet(
        f"{root}/point_lines.parquet"
    )
    return root


def test_reasons(spark, feed_dir):
    got = {(r.file_id, r.line_no): r.reason for r in lines.quarantine_invalid_lines(spark, feed_dir).collect()}
    assert got == {
        (10, 4): "not_numeric",
        (10, 5): "not_numeric",
        (10, 6): "empty",
        (10, 7): "wrong_count",
        (10, 8): "not_numeric",
        (10, 9): "not_numeric",
        (10, 10): "not_numeric",
        (10, 12): "not_numeric",
        (20, 2): "wrong_count",
        (20, 3): "wrong_count",
        (30, 1): "not_numeric",
        (30, 3): "wrong_count",
    }


def test_points_and_ids(spark, feed_dir):
    pts = {(r.dataset_id, r.id): list(r.features) for r in lines.ingest_point_lines(spark, feed_dir).collect()}
    # feed 1: f1 lines 1, 2, 3, 11, 13 then f2 line 1
    assert pts[(1, 0)] == [1.5, 2.5]
    assert pts[(1, 1)] == [1.5, 2.5]
    assert pts[(1, 2)] == [-3.0, 400.0]
    assert pts[(1, 3)] == [0.5, 5.0]
    assert pts[(1, 4)] == [7.0, 8.0]
    assert pts[(1, 5)] == [9.0, 9.0]
    assert pts[(2, 0)] == [1.0, 2.0] and (2, 1) not in pts
    assert pts[(3, 0)] == [4.0, 5.0, 6.0] and (3, 1) not in pts


def test_feed_dimension_rules(spark, feed_dir):
    dims = {r.dataset_id: r for r in lines.infer_dimension(spark, feed_dir).collect()}
    assert dims[1].reference_dims == 2 and dims[1].inferred == 2
    assert dims[2].token_count == 3 and dims[2].inferred == 2
    assert dims[3].declared is None and dims[3].inferred == 3


def test_copies_and_winner(spark, feed_dir):
    rows = {(r.file_path, r.line_no): r for r in lines.dedupe_point_lines(spark, feed_dir).collect()}
    assert rows[("/landing/a/f1.txt", 1)].copies == 2 and rows[("/landing/a/f1.txt", 1)].file_id == 12
    assert rows[("/landing/a/f1.txt", 8)].copies == 2
    assert rows[("/landing/a/f1.txt", 13)].file_id == 12


def test_windows_and_counts(spark, feed_dir):
    counts = {r.dataset_id: r for r in lines.count_windows(spark, feed_dir).collect()}
    # six points, W = 3: window 1 holds ids 0..3, window 2 ids 4..5
    assert (counts[1].points, counts[1].windows, counts[1].last_window_points) == (6, 2, 2)


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = [(i % 3, f"p{(i * 7) % 11:02d}", (i * 13) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, path string, n long").dropDuplicates(["g", "path", "n"])
    a = gapless_ids(df.repartition(7), ["g"], ["path", "n"], lead_cols=["path"], block_rows=16)
    b = gapless_ids(df.repartition(2), ["g"], ["path", "n"], lead_cols=["path"], block_rows=1 << 20)
    ga = {(r.g, r.path, r.n): r.id for r in a.collect()}
    gb = {(r.g, r.path, r.n): r.id for r in b.collect()}
    assert ga == gb
    for g in range(3):
        ids = sorted(v for (gg, _, _), v in ga.items() if gg == g)
        assert ids == list(range(len(ids)))
    expected = sorted(k for k in ga if k[0] == 0)
    assert [ga[k] for k in expected] == list(range(len(expected)))


def test_text_reader_numbers_lines_per_file(spark):
    root = tempfile.mkdtemp(prefix="carrykm-text-")
    os.makedirs(f"{root}/in")
    # Made-up point files for the test, one large enough to be split into blocks.
    big = [f"{i}.25 {i * 2}.5 " for i in range(20000)]
    with open(f"{root}/in/a.txt", "w") as fh:
        fh.write("\n".join(big) + "\n")
    with open(f"{root}/in/b.txt", "w") as fh:
        fh.write("1 2\n\n3 4\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_point_lines(spark, f"{root}/in")
        rows = got.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.value) for r in rows if r.file_path.endswith("a.txt"))
    b = sorted((r.line_no, r.value) for r in rows if r.file_path.endswith("b.txt"))
    assert a == [(i + 1, v) for i, v in enumerate(big)]
    assert b == [(1, "1 2"), (2, ""), (3, "3 4")]


def test_tokens_are_trimmed_and_parsed_once(spark):
    from carrykm.functions import tokens as T

    lines = spark.createDataFrame([(" \t1e999 \r2\t-3.5e1\r ",), ("\r \t",), ("x 0x1 NaN +.5",), (None,)], "value string")
    found = lines.select(T.numbers(T.raw_tokens(F.col("value"))).alias("nums"))
    assert [row.nums for row in found.collect()] == [[None, None, -35.0], [], [None, None, None, 0.5], None]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("try_cast") == 1 and plan.lower().count("rlike") == 1
