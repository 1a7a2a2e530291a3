WITH e AS (SELECT DISTINCT event_id, run_id, start_ts, ts, pages FROM load_events),
r AS (
  SELECT run_id, sum(coalesce(pages, 0))::BIGINT AS pages,
         (epoch_us(max(ts)) - epoch_us(min(start_ts))) / 1e6 AS secs
  FROM e GROUP BY run_id
)
SELECT r.run_id, r.pages, CASE WHEN secs > 0 THEN pages / secs END AS rate,
       lower(trim(u.db_config)) AS db_config, u.db_config AS db_config_raw,
       coalesce(u.workers, 2) AS workers
FROM r LEFT JOIN load_runs u USING (run_id)
