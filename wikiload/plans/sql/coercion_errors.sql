-- One row per raw value that fails conversion, with its field, revision position and raw text.
WITH t AS ({typed_pages}),
page_errors AS (
  SELECT title, id_text AS id, 'id' AS field, NULL::INT AS revision_index, id_text AS value FROM t WHERE id_bad
  UNION ALL
  SELECT title, id_text, 'is_redirect', NULL::INT, flag_text FROM t WHERE flag_bad
),
r AS (SELECT title, id_text, unnest(revs) AS raw, unnest(typed_revs) AS typed, unnest(range(1, len(revs) + 1)) AS i FROM t)
SELECT * FROM page_errors
UNION ALL SELECT title, id_text, 'revision.id', i::INT, raw.id FROM r WHERE raw.id IS NOT NULL AND typed.id IS NULL
UNION ALL SELECT title, id_text, 'revision.parentid', i::INT, raw.parentid FROM r WHERE raw.parentid IS NOT NULL AND typed.parentid IS NULL
UNION ALL SELECT title, id_text, 'revision.timestamp', i::INT, raw."timestamp" FROM r WHERE raw."timestamp" IS NOT NULL AND typed."timestamp" IS NULL
