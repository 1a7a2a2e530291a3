-- Flat pages that fit the target, with 32-bit ids and zoneless UTC time.
SELECT page_id::INT AS page_id, revision_id::INT AS revision_id, parent_id::INT AS parent_id,
       timezone('UTC', ts) AS ts, sha1, coalesce(is_redirect, false) AS is_redirect, revision_text, title
FROM ({flat_rows})
WHERE page_id IS NOT NULL AND page_id BETWEEN -2147483648 AND 2147483647
  AND (revision_id IS NULL OR revision_id BETWEEN -2147483648 AND 2147483647)
  AND (parent_id IS NULL OR parent_id BETWEEN -2147483648 AND 2147483647)
