-- Per run: ts - total_pages / tot_ps seconds of the earliest sample with a positive rate.
WITH s AS ({samples}),
f AS (SELECT run_id, arg_min(epoch_ms(ts) - total_pages * 1000.0 / tot_ps, ts) FILTER (WHERE tot_ps > 0) AS ms FROM s GROUP BY run_id)
SELECT run_id, timezone('UTC', make_timestamp(round(ms)::BIGINT * 1000)) AS start_ts FROM f
