-- Per configuration and worker count: mean run rate, speed-up over pg16-default and Welch's t.
WITH r AS (
  SELECT lower(trim(db_config, ' ')) AS db_config, coalesce(workers, 2)::INT AS workers,
         pages / ((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS rate
  FROM bench_runs
  WHERE pages IS NOT NULL AND finished_at > started_at
), g AS (
  SELECT db_config, workers, count(*)::BIGINT AS runs, avg(rate) AS mean_rate,
         CASE WHEN count(*) > 1 THEN var_samp(rate) / count(*) END AS error
  FROM r GROUP BY ALL
)
SELECT g.db_config, g.workers, g.runs, g.mean_rate,
       CASE WHEN b.mean_rate <> 0 THEN g.mean_rate / b.mean_rate END AS speedup,
       CASE WHEN g.db_config IS DISTINCT FROM 'pg16-default' AND g.error + b.error > 0
            THEN (g.mean_rate - b.mean_rate) / sqrt(g.error + b.error) END AS t
FROM g LEFT JOIN g b ON b.db_config = 'pg16-default' AND b.workers = g.workers
