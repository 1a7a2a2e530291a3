-- Events older than the greatest ts seen among strictly earlier arrivals minus 10 minutes.
WITH e AS (SELECT DISTINCT * FROM load_events),
m AS (
  SELECT e.*, max(ts) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM e
)
SELECT run_id, count(*)::BIGINT AS late_events, sum(coalesce(pages, 0))::BIGINT AS late_pages,
       max((epoch_us(arrived_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM m WHERE epoch_us(ts) < epoch_us(seen) - 600000000
GROUP BY run_id
