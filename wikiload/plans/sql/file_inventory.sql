-- Per folder: count of .zwi names and their lowest and highest leading number.
WITH f AS (
  SELECT regexp_extract(path, '^(.*/)', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name FROM zwi_files
)
SELECT folder, count(*) FILTER (WHERE name LIKE '%.zwi') AS files,
       min(CASE WHEN name LIKE '%.zwi' THEN coalesce(try_cast(nullif(regexp_extract(name, '^([0-9]+)', 1), '') AS INT), 0) END) AS first_no,
       max(CASE WHEN name LIKE '%.zwi' THEN coalesce(try_cast(nullif(regexp_extract(name, '^([0-9]+)', 1), '') AS INT), 0) END) AS last_no
FROM f GROUP BY folder
