-- One row per run: recovered start, last sample, pages, duration, rate, peak queue, samples.
WITH s AS ({samples}), st AS ({recover_run_start}),
r AS (SELECT run_id, max(total_pages) AS pages, max(ts) AS end_ts, max(queue_length) AS peak_queue, count(*)::BIGINT AS samples FROM s GROUP BY run_id)
SELECT run_id, start_ts, end_ts, pages, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s,
       CASE WHEN epoch_us(end_ts) <> epoch_us(start_ts) THEN pages / ((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) END AS rate,
       peak_queue, samples
FROM r LEFT JOIN st USING (run_id)
