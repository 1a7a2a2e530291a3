-- Well-formed pages with no or several revisions, with the count and reason.
SELECT title, id, coalesce(len(revision), 0)::INT AS revisions,
       CASE WHEN coalesce(len(revision), 0) = 0 THEN 'no_revision' ELSE 'multiple_revisions' END AS reason
FROM raw_pages WHERE _corrupt_record IS NULL AND coalesce(len(revision), 0) <> 1
