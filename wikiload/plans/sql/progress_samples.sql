-- Pages per run in 500 ms epoch-aligned buckets stamped with their end, with a running total.
WITH e AS (SELECT DISTINCT event_id, run_id, ts, pages FROM load_events),
b AS (
  SELECT run_id, timezone('UTC', make_timestamp((floor(epoch_us(ts) / 500000) + 1)::BIGINT * 500000)) AS ts,
         sum(coalesce(pages, 0))::BIGINT AS pages
  FROM e GROUP BY ALL
)
SELECT run_id, ts, pages, sum(pages) OVER (PARTITION BY run_id ORDER BY ts)::BIGINT AS total_pages FROM b
