-- Flat pages the target would refuse, with the first rule they break.
SELECT page_id, revision_id, parent_id, title,
  CASE WHEN page_id IS NULL THEN 'null_page_id'
       WHEN page_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'page_id_out_of_range'
       WHEN revision_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'revision_id_out_of_range'
       ELSE 'parent_id_out_of_range' END AS reason
FROM ({flat_rows})
WHERE NOT (page_id IS NOT NULL AND page_id BETWEEN -2147483648 AND 2147483647
  AND (revision_id IS NULL OR revision_id BETWEEN -2147483648 AND 2147483647)
  AND (parent_id IS NULL OR parent_id BETWEEN -2147483648 AND 2147483647))
