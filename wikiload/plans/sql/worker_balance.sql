-- Pages and batches per run and worker, and the worker's share of the run.
WITH e AS (SELECT DISTINCT event_id, run_id, worker, pages FROM load_events),
w AS (SELECT run_id, worker, sum(coalesce(pages, 0))::BIGINT AS pages, count(*)::BIGINT AS batches FROM e GROUP BY ALL)
SELECT run_id, worker, pages, batches,
       CASE WHEN sum(pages) OVER (PARTITION BY run_id) <> 0 THEN pages / sum(pages) OVER (PARTITION BY run_id) END AS share
FROM w
