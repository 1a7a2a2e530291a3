-- Pages per run and whole elapsed second since the run's start, with a running total.
WITH e AS (SELECT DISTINCT event_id, run_id, start_ts, ts, pages FROM load_events),
s AS (
  SELECT run_id, floor((epoch_us(ts) - epoch_us(start_ts)) / 1000000)::BIGINT AS elapsed_s,
         sum(coalesce(pages, 0))::BIGINT AS pages
  FROM e GROUP BY ALL
)
SELECT run_id, elapsed_s, pages, sum(pages) OVER (PARTITION BY run_id ORDER BY elapsed_s)::BIGINT AS total_pages FROM s
