-- Logged final total against pages counted from completion events, per run.
WITH s AS ({samples}),
l AS (SELECT run_id, max(total_pages) AS logged_pages FROM s GROUP BY run_id),
e AS (SELECT run_id, sum(coalesce(pages, 0))::BIGINT AS event_pages FROM (SELECT DISTINCT event_id, run_id, pages FROM load_events) GROUP BY run_id)
SELECT coalesce(l.run_id, e.run_id) AS run_id, logged_pages, event_pages, event_pages - logged_pages AS diff
FROM l FULL OUTER JOIN e ON l.run_id = e.run_id
