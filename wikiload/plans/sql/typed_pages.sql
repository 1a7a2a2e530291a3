WITH w AS (SELECT *, coalesce(revision, []) AS revs FROM raw_pages WHERE _corrupt_record IS NULL),
t AS (
  SELECT title, id AS id_text, is_redirect AS flag_text, redirect, revs,
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN try_cast(trim(id) AS BIGINT) END AS id,
    CASE WHEN lower(is_redirect) IN ('true', 'yes') THEN true WHEN lower(is_redirect) IN ('false', 'no') THEN false END AS flag,
    list_transform(revs, lambda r: {
      'id': CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN try_cast(trim(r.id) AS BIGINT) END,
      'parentid': CASE WHEN regexp_full_match(trim(r.parentid), '[+-]?[0-9]+') THEN try_cast(trim(r.parentid) AS BIGINT) END,
      'timestamp': CASE WHEN regexp_full_match(r."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                   THEN try_cast(CASE WHEN regexp_matches(r."timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN r."timestamp" ELSE r."timestamp" || 'Z' END AS TIMESTAMPTZ) END,
      'sha1': r.sha1, 'text': r."text"}) AS typed_revs
  FROM w
)
SELECT *,
  id_text IS NOT NULL AND id IS NULL AS id_bad,
  flag_text IS NOT NULL AND flag IS NULL AS flag_bad,
  len(list_filter(list_zip(revs, typed_revs), lambda p: p[1].id IS NOT NULL AND p[2].id IS NULL)) > 0 AS rev_id_bad,
  len(list_filter(list_zip(revs, typed_revs), lambda p: p[1].parentid IS NOT NULL AND p[2].parentid IS NULL)) > 0 AS rev_parent_bad,
  len(list_filter(list_zip(revs, typed_revs), lambda p: p[1]."timestamp" IS NOT NULL AND p[2]."timestamp" IS NULL)) > 0 AS rev_ts_bad
FROM t
