-- Per worker count (null as 2): runs, mean run rate and rate per worker.
WITH rr AS ({run_rates})
SELECT workers::INT AS workers, count(*)::BIGINT AS runs, avg(rate) AS mean_rate, avg(rate) / workers AS rate_per_worker
FROM rr GROUP BY workers
