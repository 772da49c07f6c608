"""Reference SQL (DuckDB dialect) for the saved-state jobs in ``latest.py``."""

from carrykm.plans.weighted_sql import CLEAN_PRELUDE

# Latest committed batch per feed, then clean points assigned to its centres.
LATEST_PRELUDE = CLEAN_PRELUDE + r"""
, snaps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_id, prediction ORDER BY written_at) AS r
    FROM summary_snapshots
  ) WHERE r = 1
),
batches AS (
  SELECT run_id, batch_id, any_value(dataset_id) AS dataset_id, max(written_at) AS t
  FROM summary_snapshots GROUP BY run_id, batch_id HAVING bool_and(committed)
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY t DESC, run_id DESC, batch_id DESC) AS r
    FROM batches
  ) WHERE r = 1
),
latest AS (
  SELECT s.dataset_id, s.run_id, s.batch_id, s.window_id, s.prediction, s.features, s.weight
  FROM snaps s JOIN chosen c USING (run_id, batch_id)
),
pairs AS (
  SELECT p.dataset_id, p.point_id, p.weight, p.k, l.prediction, l.weight AS centre_weight,
    list_sum(list_transform(list_zip(p.features, l.features), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS d2
  FROM clean p JOIN latest l USING (dataset_id)
),
assigned AS (
  SELECT dataset_id, point_id, weight, prediction, sqrt(d2) AS dist FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, prediction) AS r FROM pairs
  ) WHERE r = 1
)
"""

LATEST_COMMITTED_SUMMARY_SQL = LATEST_PRELUDE + """
SELECT dataset_id, run_id, batch_id, window_id, prediction, features, weight FROM latest
"""

ASSIGN_CLUSTERS_SQL = LATEST_PRELUDE + """
SELECT dataset_id, point_id, prediction, dist FROM assigned
"""

CLUSTER_SIZES_SQL = LATEST_PRELUDE + """
SELECT l.dataset_id, l.prediction, count(a.point_id) AS points
FROM latest l LEFT JOIN assigned a USING (dataset_id, prediction)
GROUP BY l.dataset_id, l.prediction
"""

CLUSTER_WEIGHTS_SQL = LATEST_PRELUDE + """
SELECT l.dataset_id, l.prediction, coalesce(sum(a.weight), 0.0) AS weight
FROM latest l LEFT JOIN assigned a USING (dataset_id, prediction)
GROUP BY l.dataset_id, l.prediction
"""

CLUSTER_DISTANCE_STATS_SQL = LATEST_PRELUDE + """
SELECT dataset_id, prediction, count(*) AS points, min(dist) AS min_dist, max(dist) AS max_dist,
  CASE WHEN sum(weight) > 0 THEN sum(weight * dist) / sum(weight) END AS mean_dist
FROM assigned GROUP BY dataset_id, prediction
"""

CLUSTER_COST_SQL = LATEST_PRELUDE + """
SELECT dataset_id, count(*) AS points, sum(weight) AS total_weight, sum(weight * dist * dist) AS cost,
  CASE WHEN sum(weight) <> 0 THEN sum(weight * dist * dist) / sum(weight) END AS mean_cost
FROM assigned GROUP BY dataset_id
"""

FARTHEST_POINTS_PER_CLUSTER_SQL = LATEST_PRELUDE + """
SELECT dataset_id, prediction, rank, point_id, dist, weight FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id, prediction ORDER BY dist DESC, point_id) AS INTEGER) AS rank
  FROM assigned
) WHERE rank <= 10
"""

POINT_CENTER_DISTANCES_SQL = LATEST_PRELUDE + """
SELECT dataset_id, point_id, prediction, sqrt(d2) AS distance,
  CAST(row_number() OVER (PARTITION BY point_id ORDER BY sqrt(d2), prediction) AS INTEGER) AS rank
FROM pairs
"""

UPSERT_SUMMARY_HISTORY_SQL = """
WITH snaps AS (SELECT DISTINCT * FROM summary_snapshots WHERE committed)
SELECT dataset_id, window_id, prediction, run_id, batch_id, features, weight, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, window_id, prediction
    ORDER BY written_at DESC, run_id DESC, batch_id DESC) AS r FROM snaps
) WHERE r = 1
"""

SNAPSHOT_CENTER_DRIFT_SQL = """
WITH snaps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_id, prediction ORDER BY written_at) AS r
    FROM summary_snapshots WHERE committed
  ) WHERE r = 1
),
pairs AS (
  SELECT run_id, batch_id, lag(batch_id) OVER (PARTITION BY run_id ORDER BY batch_id) AS prev
  FROM (SELECT DISTINCT run_id, batch_id FROM snaps)
)
SELECT c.run_id, c.dataset_id, c.batch_id, c.prediction,
  sqrt(list_sum(list_transform(list_zip(c.features, o.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS shift,
  c.weight - o.weight AS weight_change
FROM snaps c JOIN pairs p USING (run_id, batch_id)
JOIN snaps o ON o.run_id = c.run_id AND o.batch_id = p.prev AND o.prediction = c.prediction
"""

# Report steps: centres attached to points, distances, cluster minima.
ATTACH_CENTERS_SQL = LATEST_PRELUDE + """
SELECT a.dataset_id, a.point_id, p.features, a.weight AS input_weight, a.prediction,
  l.features AS center, l.weight
FROM assigned a JOIN clean p USING (dataset_id, point_id) JOIN latest l USING (dataset_id, prediction)
"""

WITH_CENTER_DISTANCE_SQL = LATEST_PRELUDE + """
SELECT a.dataset_id, a.point_id, p.features, a.prediction, l.features AS center, a.dist
FROM assigned a JOIN clean p USING (dataset_id, point_id) JOIN latest l USING (dataset_id, prediction)
"""

CLUSTER_MIN_DISTANCE_SQL = LATEST_PRELUDE + """
SELECT dataset_id, prediction, min(dist) AS min_dist FROM assigned GROUP BY dataset_id, prediction
"""

ATTACH_MIN_DISTANCE_SQL = LATEST_PRELUDE + """
SELECT a.dataset_id, a.point_id, a.prediction, a.dist, m.min_dist
FROM assigned a
JOIN (SELECT dataset_id, prediction, min(dist) AS min_dist FROM assigned GROUP BY dataset_id, prediction) m
  USING (dataset_id, prediction)
"""

DISTINCT_CENTERS_SQL = LATEST_PRELUDE + """
SELECT l.dataset_id, l.prediction, l.features AS center
FROM latest l WHERE EXISTS (
  SELECT 1 FROM assigned a WHERE a.dataset_id = l.dataset_id AND a.prediction = l.prediction
)
"""
