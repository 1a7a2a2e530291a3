-- Well-formed pages with exactly one revision, values untouched.
SELECT title, id, is_redirect, redirect, revision FROM raw_pages
WHERE _corrupt_record IS NULL AND coalesce(len(revision), 0) = 1
