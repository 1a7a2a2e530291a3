-- Pages per second since the recovered run start at each sample.
WITH s AS ({samples}), st AS ({recover_run_start})
SELECT run_id, ts, total_pages,
       CASE WHEN epoch_ms(ts) - epoch_ms(start_ts) <> 0 THEN 1000.0 * total_pages / (epoch_ms(ts) - epoch_ms(start_ts)) END AS tot_ps
FROM s LEFT JOIN st USING (run_id)
