"""Reference SQL (DuckDB dialect) for the text-feed jobs in ``lines.py``.

Each constant states what its job returns, over the tables registered as
views under their own names; the tests compare the Spark jobs with them.
"""

# Distinct lines with the winning copy, tokens, the feed's dimension, the
# rejection reason and the coordinates.
LINE_PRELUDE = r"""
WITH delivered AS (
  SELECT pl.file_id, pl.line_no, pl.value, f.dataset_id, f.file_path, f.landed_at
  FROM point_lines pl JOIN input_files f USING (file_id)
),
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY file_path, line_no) AS copies,
    row_number() OVER (PARTITION BY file_path, line_no ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM delivered
),
lines AS (
  SELECT dataset_id, file_path, line_no, file_id, value, copies FROM ranked WHERE rn = 1
),
trimmed AS (
  SELECT l.*, d.dims, d.label_token, d.k, d.window_size,
    regexp_replace(l.value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t
  FROM lines l JOIN datasets d USING (dataset_id)
),
raw AS (
  SELECT *, CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '[ \t]+') END AS raw_tokens
  FROM trimmed
),
tok AS (
  SELECT *, len(raw_tokens) AS token_count,
    CASE WHEN label_token AND len(raw_tokens) > 0 THEN raw_tokens[1:len(raw_tokens) - 1] ELSE raw_tokens END AS tokens
  FROM raw
),
num AS (
  SELECT *,
    list_transform(tokens, lambda x: CASE
      WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END) AS nums
  FROM tok
),
first_numeric AS (
  SELECT dataset_id, len(tokens) AS first_dim FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY file_path, line_no) AS r
    FROM num WHERE len(tokens) > 0 AND len(list_filter(nums, lambda x: x IS NULL)) = 0
  ) WHERE r = 1
),
dims AS (
  SELECT d.dataset_id, coalesce(d.dims, f.first_dim) AS dim
  FROM datasets d LEFT JOIN first_numeric f USING (dataset_id)
),
judged AS (
  SELECT n.*, dims.dim,
    CASE
      WHEN token_count = 0 THEN 'empty'
      WHEN len(list_filter(nums, lambda x: x IS NULL)) > 0 THEN 'not_numeric'
      WHEN dims.dim IS NULL OR len(tokens) <> dims.dim THEN 'wrong_count'
    END AS reason,
    CASE WHEN dims.dim IS NOT NULL THEN list_transform(range(dims.dim), lambda i: nums[i + 1]) END AS coords
  FROM num n JOIN dims USING (dataset_id)
),
valid_points AS (
  SELECT dataset_id, file_path, line_no, file_id, window_size, coords AS features,
    row_number() OVER (PARTITION BY dataset_id ORDER BY file_path, line_no) - 1 AS id
  FROM judged WHERE reason IS NULL
),
points AS (
  SELECT *, CASE WHEN id <= window_size THEN 1 ELSE CAST(ceil(id / window_size) AS BIGINT) END AS window_id
  FROM valid_points
)
"""

DEDUPE_POINT_LINES_SQL = LINE_PRELUDE + """
SELECT dataset_id, file_path, line_no, file_id, value, copies FROM lines
"""

INFER_DIMENSION_SQL = LINE_PRELUDE + """
SELECT n.dataset_id, n.dims AS declared,
  len(string_split(n.value, ' ')) - 1 AS reference_dims,
  n.token_count, d.dim AS inferred
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY file_path, line_no) AS r FROM num) n
JOIN dims d USING (dataset_id)
WHERE n.r = 1
"""

PARSE_POINTS_SQL = LINE_PRELUDE + """
SELECT dataset_id, file_id, line_no, coords, reason IS NULL AS valid FROM judged
"""

WITH_ROW_ID_SQL = LINE_PRELUDE + """
SELECT dataset_id, file_id, line_no,
  row_number() OVER (PARTITION BY dataset_id ORDER BY file_path, line_no) - 1 AS row_id
FROM lines
"""

QUARANTINE_INVALID_LINES_SQL = LINE_PRELUDE + """
SELECT dataset_id, file_id, line_no, value, reason FROM judged WHERE reason IS NOT NULL
"""

INGEST_POINT_LINES_SQL = LINE_PRELUDE + """
SELECT dataset_id, id, window_id, features, 1.0::DOUBLE AS weight FROM points
"""

COUNT_WINDOWS_SQL = LINE_PRELUDE + """
SELECT dataset_id, count(*) AS points, max(window_id) AS windows,
  count(*) FILTER (WHERE window_id = (SELECT max(window_id) FROM points p2 WHERE p2.dataset_id = points.dataset_id))
    AS last_window_points
FROM points GROUP BY dataset_id
"""

FILE_ID_RANGES_SQL = LINE_PRELUDE + """
SELECT dataset_id, file_path, min(id) AS first_id, max(id) AS last_id, count(*) AS points
FROM points GROUP BY dataset_id, file_path
"""

WINDOW_MANIFEST_SQL = LINE_PRELUDE + """
SELECT dataset_id, window_id, min(id) AS first_id, max(id) AS last_id, count(*) AS points,
  arg_min(file_path, id) AS first_file_path, arg_max(file_path, id) AS last_file_path
FROM points GROUP BY dataset_id, window_id
"""

SELECT_WINDOW_SQL = LINE_PRELUDE + """
SELECT dataset_id, id, features, 1.0::DOUBLE AS weight FROM points WHERE window_id = 2
"""

DIMENSION_PROFILE_SQL = LINE_PRELUDE + """
SELECT dataset_id, token_count AS tokens, count(*) AS lines, count(DISTINCT file_path) AS files
FROM tok GROUP BY dataset_id, token_count
"""

VALIDATE_POINT_LINES_SQL = LINE_PRELUDE + r"""
, per_delivery AS (
  SELECT file_id, dataset_id, file_path, line_no, count(*) AS n_rows, any_value(value) AS value
  FROM delivered GROUP BY file_id, dataset_id, file_path, line_no
),
per_tok AS (
  SELECT p.*, dd.label_token, dims.dim,
    CASE WHEN regexp_replace(p.value, '^[ \t\r]+|[ \t\r]+$', '', 'g') = '' THEN []::VARCHAR[]
      ELSE regexp_split_to_array(regexp_replace(p.value, '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[ \t]+') END AS raw_tokens
  FROM per_delivery p JOIN datasets dd USING (dataset_id) JOIN dims USING (dataset_id)
),
per_judged AS (
  SELECT *,
    CASE WHEN label_token AND len(raw_tokens) > 0 THEN raw_tokens[1:len(raw_tokens) - 1] ELSE raw_tokens END AS tokens2
  FROM per_tok
),
per_reason AS (
  SELECT *,
    CASE
      WHEN len(raw_tokens) = 0 THEN 'empty'
      WHEN len(list_filter(tokens2, lambda x: NOT (regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) > 0 THEN 'not_numeric'
      WHEN dim IS NULL OR len(tokens2) <> dim THEN 'wrong_count'
    END AS reason
  FROM per_judged
)
SELECT file_id, dataset_id, file_path, sum(n_rows) AS rows, count(*) AS lines,
  sum(n_rows) - count(*) AS repeated,
  count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason = 'empty') AS empty,
  count(*) FILTER (WHERE reason = 'not_numeric') AS not_numeric,
  count(*) FILTER (WHERE reason = 'wrong_count') AS wrong_count
FROM per_reason GROUP BY file_id, dataset_id, file_path
"""

REDELIVERED_FILES_SQL = """
WITH paths AS (
  SELECT file_path, count(*) AS deliveries, any_value(dataset_id) AS dataset_id,
    arg_min(file_id, (landed_at, file_id)) AS first_file_id,
    arg_max(file_id, (landed_at, file_id)) AS last_file_id
  FROM input_files GROUP BY file_path HAVING count(*) > 1
),
pairs AS (
  SELECT DISTINCT f.file_path, f.file_id, pl.line_no, pl.value
  FROM point_lines pl JOIN input_files f USING (file_id) JOIN paths USING (file_path)
),
holders AS (
  SELECT file_path, line_no, value, count(*) AS n FROM pairs GROUP BY ALL
)
SELECT p.file_path, p.dataset_id, p.deliveries, p.first_file_id, p.last_file_id,
  coalesce(min(h.n) = p.deliveries, true) AS same_lines
FROM paths p LEFT JOIN holders h USING (file_path)
GROUP BY p.file_path, p.dataset_id, p.deliveries, p.first_file_id, p.last_file_id
"""

LATE_FILES_SQL = """
SELECT a.file_id, a.dataset_id, a.file_path, a.landed_at, count(*) AS overtaken_by, a.created_at
FROM input_files a JOIN input_files b
  ON a.dataset_id = b.dataset_id AND b.file_path > a.file_path AND b.landed_at < a.landed_at
GROUP BY a.file_id, a.dataset_id, a.file_path, a.landed_at, a.created_at
"""
