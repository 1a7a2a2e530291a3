-- Pages seen, kept, dropped by reason and corrupt, counted on unconverted values.
SELECT count(*) FILTER (WHERE _corrupt_record IS NULL) AS seen,
       count(*) FILTER (WHERE _corrupt_record IS NULL AND coalesce(len(revision), 0) = 1) AS kept,
       count(*) FILTER (WHERE _corrupt_record IS NULL AND coalesce(len(revision), 0) = 0) AS no_revision,
       count(*) FILTER (WHERE _corrupt_record IS NULL AND coalesce(len(revision), 0) >= 2) AS multiple_revisions,
       count(*) FILTER (WHERE _corrupt_record IS NOT NULL) AS corrupt
FROM raw_pages
