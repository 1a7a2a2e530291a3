-- Numbers below each folder's highest seven-digit block number with no file.
WITH n AS (
  SELECT DISTINCT regexp_extract(path, '^(.*/)', 1) AS folder, left(regexp_extract(path, '([^/]*)$', 1), 7)::INT AS no
  FROM zwi_files WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '[0-9]{7}\.zwi')
),
t AS (SELECT folder, max(no) AS top FROM n GROUP BY folder),
c AS (SELECT folder, unnest(range(1, top)) AS missing_no FROM t)
SELECT folder, missing_no::INT AS missing_no FROM c ANTI JOIN n ON c.folder = n.folder AND c.missing_no = n.no
