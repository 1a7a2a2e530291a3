-- Raw page text converted to declared types, with the sorted list of failing fields.
SELECT title, id, flag AS is_redirect, redirect, typed_revs AS revisions,
  list_filter([CASE WHEN id_bad THEN 'id' END, CASE WHEN flag_bad THEN 'is_redirect' END,
               CASE WHEN rev_id_bad THEN 'revision.id' END, CASE WHEN rev_parent_bad THEN 'revision.parentid' END,
               CASE WHEN rev_ts_bad THEN 'revision.timestamp' END], lambda x: x IS NOT NULL) AS errors
FROM ({typed_pages})
