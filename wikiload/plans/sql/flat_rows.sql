SELECT id AS page_id, typed_revs[1].id AS revision_id, typed_revs[1].parentid AS parent_id,
       date_trunc('second', typed_revs[1]."timestamp") AS ts, typed_revs[1].sha1 AS sha1,
       coalesce(flag, false) AS is_redirect, typed_revs[1]."text" AS revision_text, title
FROM ({typed_pages})
WHERE len(revs) = 1 AND NOT (id_bad OR flag_bad OR rev_id_bad OR rev_parent_bad OR rev_ts_bad)
