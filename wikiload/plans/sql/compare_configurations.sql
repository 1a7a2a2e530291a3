-- Per trimmed, lower-cased configuration: runs, pages, best and mean run rate.
WITH rr AS ({run_rates})
SELECT db_config, count(*)::BIGINT AS runs, sum(pages)::BIGINT AS total_pages,
       max(rate) AS best_rate, avg(rate) AS mean_rate
FROM rr GROUP BY db_config
