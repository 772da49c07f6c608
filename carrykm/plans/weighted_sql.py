"""Reference SQL (DuckDB dialect) for the weighted-feed jobs in ``weighted.py``."""

# Winning records, the feed's dimension, validity and producer-order ids.
CLEAN_PRELUDE = r"""
WITH rows AS (SELECT DISTINCT * FROM weighted_points),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY received_at DESC, seq DESC) AS rn FROM rows
  ) WHERE rn = 1
),
looks AS (
  SELECT *, features IS NOT NULL AND len(features) > 0
    AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0 AS ok
  FROM winners
),
first_ok AS (
  SELECT dataset_id, len(features) AS first_dim FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY seq, point_id) AS r FROM looks WHERE ok
  ) WHERE r = 1
),
feeds AS (
  SELECT d.dataset_id, d.k, d.window_size, coalesce(d.dims, f.first_dim) AS dim
  FROM datasets d LEFT JOIN first_ok f USING (dataset_id)
),
judged AS (
  SELECT l.*, feeds.k, feeds.window_size, feeds.dim,
    CASE
      WHEN l.features IS NULL THEN 'null_features'
      WHEN feeds.dim IS NULL OR len(l.features) <> feeds.dim THEN 'wrong_length'
      WHEN len(list_filter(l.features, lambda x: x IS NULL OR NOT isfinite(x))) > 0 THEN 'non_finite'
      WHEN l.weight IS NULL OR NOT isfinite(l.weight) OR l.weight < 0 THEN 'bad_weight'
    END AS reason
  FROM looks l LEFT JOIN feeds USING (dataset_id)
),
clean AS (
  SELECT dataset_id, point_id, seq, features, weight, k, window_size,
    row_number() OVER (PARTITION BY dataset_id ORDER BY seq, point_id) - 1 AS id
  FROM judged WHERE reason IS NULL
)
"""

CLEAN_WEIGHTED_POINTS_SQL = CLEAN_PRELUDE + """
SELECT dataset_id, point_id, seq, id, features, weight FROM clean
"""

WEIGHTED_POINTS_VALIDATION_SQL = CLEAN_PRELUDE + """
, counts AS (
  SELECT dataset_id, count(*) AS n_rows FROM weighted_points GROUP BY dataset_id
),
distinct_counts AS (
  SELECT dataset_id, count(*) AS n_distinct FROM rows GROUP BY dataset_id
)
SELECT j.dataset_id, c.n_rows AS rows, c.n_rows - dc.n_distinct AS repeated, count(*) AS records,
  count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason = 'null_features') AS null_features,
  count(*) FILTER (WHERE reason = 'wrong_length') AS wrong_length,
  count(*) FILTER (WHERE reason = 'non_finite') AS non_finite,
  count(*) FILTER (WHERE reason = 'bad_weight') AS bad_weight
FROM judged j JOIN counts c USING (dataset_id) JOIN distinct_counts dc USING (dataset_id)
GROUP BY j.dataset_id, c.n_rows, dc.n_distinct
"""

ASSIGN_WINDOWS_SQL = CLEAN_PRELUDE + """
SELECT dataset_id, point_id, id,
  CASE WHEN id <= window_size THEN 1 ELSE CAST(ceil(id / window_size) AS BIGINT) END AS legacy_window,
  CAST(floor(id / window_size) AS BIGINT) + 1 AS uniform_window
FROM clean
"""

COLLAPSE_DUPLICATE_POINTS_SQL = CLEAN_PRELUDE + """
SELECT dataset_id, list_transform(features, lambda x: x + 0.0) AS features, sum(weight) AS weight,
  count(*) AS records, min(id) AS first_id
FROM clean GROUP BY dataset_id, list_transform(features, lambda x: x + 0.0)
"""

OUT_OF_ORDER_POINTS_SQL = CLEAN_PRELUDE + """
SELECT a.dataset_id, a.point_id, a.seq, a.received_at, count(*) AS overtaken_by
FROM winners a JOIN winners b
  ON a.dataset_id = b.dataset_id AND b.seq > a.seq AND b.received_at < a.received_at
GROUP BY a.dataset_id, a.point_id, a.seq, a.received_at
"""
