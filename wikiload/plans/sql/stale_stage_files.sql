-- Block files older than the file numbered one lower, and every file above a stale one.
WITH f AS (
  SELECT path, regexp_extract(path, '^(.*/)', 1) AS folder, modification_time,
         coalesce(try_cast(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)', 1), '') AS INT), 0) AS file_no
  FROM zwi_files WHERE path LIKE '%.zwi'
),
o AS (
  SELECT *, coalesce(modification_time < lag(modification_time) OVER w AND lag(file_no) OVER w = file_no - 1, false) AS older
  FROM f WINDOW w AS (PARTITION BY folder ORDER BY file_no, path)
),
s AS (SELECT *, bool_or(older) OVER (PARTITION BY folder ORDER BY file_no, path ROWS UNBOUNDED PRECEDING) AS stale FROM o)
SELECT path, file_no, modification_time FROM s WHERE stale
