WITH x AS (
  SELECT path, line_no, line,
         nullif(regexp_extract(path, 'run_id=([^/]+)/', 1), '') AS run_id,
         regexp_extract(line, '^\[(.+)\] (.+)$', 1) AS stamp,
         regexp_extract(line, '^\[(.+)\] (.+)$', 2) AS body
  FROM load_logs
),
y AS (
  SELECT *,
    CASE WHEN regexp_matches(stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN try_cast(stamp AS TIMESTAMPTZ) END AS t,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM x
),
z AS (
  SELECT *,
    t IS NOT NULL AND run_id IS NOT NULL AND j IS NOT NULL
    AND json_type(j, '$.pages_ps') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(j, '$.tot_ps') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(j, '$.total_pages') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.cycle_pages') IN ('BIGINT', 'UBIGINT') AS ok
  FROM y
)
SELECT path, run_id, line_no,
  CASE WHEN ok THEN t END AS ts,
  CASE WHEN ok THEN (j ->> '$.pages_ps')::DOUBLE END AS pages_ps,
  CASE WHEN ok THEN (j ->> '$.tot_ps')::DOUBLE END AS tot_ps,
  CASE WHEN ok THEN (j ->> '$.total_pages')::BIGINT END AS total_pages,
  CASE WHEN ok THEN (j ->> '$.cycle_pages')::BIGINT END AS cycle_pages,
  CASE WHEN ok AND json_type(j, '$.queue_length') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.queue_length')::BIGINT END AS queue_length,
  ok
FROM z
