-- The ten runs with the highest overall rate, ties by run id.
WITH rr AS ({run_rates})
SELECT (row_number() OVER (ORDER BY rate DESC, run_id))::INT AS rank, run_id, db_config_raw AS db_config,
       workers::INT AS workers, pages, rate
FROM rr WHERE rate IS NOT NULL
ORDER BY rate DESC, run_id LIMIT 10
