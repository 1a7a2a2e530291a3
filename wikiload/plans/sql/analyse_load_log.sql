-- Per sample: total, delta, recomputed interval rate and cumulative rate.
WITH ir AS ({interval_rate}), s AS ({samples}), st AS ({recover_run_start})
SELECT ir.run_id, ir.ts, s.total_pages, ir.cycle_pages AS delta_pages, ir.pages_ps AS interval_ps,
       CASE WHEN epoch_ms(ir.ts) - epoch_ms(start_ts) <> 0 THEN 1000.0 * s.total_pages / (epoch_ms(ir.ts) - epoch_ms(start_ts)) END AS cumulative_ps,
       s.queue_length
FROM ir JOIN s USING (run_id, ts) LEFT JOIN st USING (run_id)
