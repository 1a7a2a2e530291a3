-- The converted is_redirect element, false when absent; the redirect tag is ignored by default.
SELECT title, id, redirect IS NOT NULL AS has_tag, false AS detect_tag,
       coalesce(lower(is_redirect) IN ('true', 'yes'), false) AS flag
FROM raw_pages
WHERE _corrupt_record IS NULL AND (is_redirect IS NULL OR lower(is_redirect) IN ('true', 'yes', 'false', 'no'))
