-- Flat pages numbered from 1 by page_id then revision_id (nulls last), 5000 per file.
WITH n AS (SELECT page_id, revision_id, row_number() OVER (ORDER BY page_id NULLS LAST, revision_id NULLS LAST) AS n FROM ({flat_rows}))
SELECT page_id, revision_id, n, ((n - 1) // 5000 + 1)::INT AS file_no FROM n
