"""Every job with reference SQL equals it, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

import pytest
from frames import assert_matches, duck

from carrykm.plans import latest, latest_sql, lines, lines_sql, weighted, weighted_sql

CASES = [
    (lines, lines_sql, "dedupe_point_lines", ["file_path", "line_no"]),
    (lines, lines_sql, "infer_dimension", ["dataset_id"]),
    (lines, lines_sql, "parse_points", ["file_id", "line_no"]),
    (lines, lines_sql, "with_row_id", ["file_id", "line_no"]),
    (lines, lines_sql, "quarantine_invalid_lines", ["file_id", "line_no"]),
    (lines, lines_sql, "validate_point_lines", ["file_id"]),
    (lines, lines_sql, "redelivered_files", ["file_path"]),
    (lines, lines_sql, "dimension_profile", ["dataset_id", "tokens"]),
    (lines, lines_sql, "file_id_ranges", ["dataset_id", "file_path"]),
    (lines, lines_sql, "ingest_point_lines", ["dataset_id", "id"]),
    (lines, lines_sql, "count_windows", ["dataset_id"]),
    (lines, lines_sql, "select_window", ["dataset_id", "id"]),
    (lines, lines_sql, "window_manifest", ["dataset_id", "window_id"]),
    (lines, lines_sql, "late_files", ["file_id"]),
    (weighted, weighted_sql, "clean_weighted_points", ["point_id"]),
    (weighted, weighted_sql, "weighted_points_validation", ["dataset_id"]),
    (weighted, weighted_sql, "assign_windows", ["point_id"]),
    (weighted, weighted_sql, "collapse_duplicate_points", ["dataset_id", "first_id"]),
    (weighted, weighted_sql, "out_of_order_points", ["point_id"]),
    (latest, latest_sql, "latest_committed_summary", ["dataset_id", "prediction"]),
    (latest, latest_sql, "upsert_summary_history", ["dataset_id", "window_id", "prediction"]),
    (latest, latest_sql, "snapshot_center_drift", ["run_id", "batch_id", "prediction"]),
    (latest, latest_sql, "assign_clusters", ["point_id"]),
    (latest, latest_sql, "cluster_sizes", ["dataset_id", "prediction"]),
    (latest, latest_sql, "cluster_weights", ["dataset_id", "prediction"]),
    (latest, latest_sql, "cluster_distance_stats", ["dataset_id", "prediction"]),
    (latest, latest_sql, "point_center_distances", ["point_id", "prediction"]),
    (latest, latest_sql, "farthest_points_per_cluster", ["dataset_id", "prediction", "rank"]),
    (latest, latest_sql, "cluster_cost", ["dataset_id"]),
    (latest, latest_sql, "attach_centers", ["point_id"]),
    (latest, latest_sql, "with_center_distance", ["point_id"]),
    (latest, latest_sql, "cluster_min_distance", ["dataset_id", "prediction"]),
    (latest, latest_sql, "attach_min_distance", ["point_id"]),
    (latest, latest_sql, "distinct_centers", ["dataset_id", "prediction"]),
]


@pytest.mark.parametrize("module,sql,name,key", CASES, ids=[c[2] for c in CASES])
def test_small_tables(spark, small, module, sql, name, key):
    assert_matches(getattr(module, name)(spark, small), duck(small), getattr(sql, name.upper() + "_SQL"), key)


@pytest.mark.parametrize("module,sql,name,key", CASES, ids=[c[2] for c in CASES])
def test_odd_tables(spark, odd, module, sql, name, key):
    assert_matches(getattr(module, name)(spark, odd), duck(odd), getattr(sql, name.upper() + "_SQL"), key)


def test_overtaking_counts_do_not_depend_on_block_size(spark, odd):
    con = duck(odd)
    assert_matches(lines.late_files(spark, odd, block_rows=2), con, lines_sql.LATE_FILES_SQL, ["file_id"])
    assert_matches(
        weighted.out_of_order_points(spark, odd, block_rows=5), con, weighted_sql.OUT_OF_ORDER_POINTS_SQL, ["point_id"]
    )
