-- Consecutive distinct event times of a run more than 60 s apart.
WITH t AS (SELECT DISTINCT run_id, ts FROM load_events),
p AS (SELECT run_id, lag(ts) OVER (PARTITION BY run_id ORDER BY ts) AS prev_ts, ts FROM t)
SELECT run_id, prev_ts AS stall_start, ts AS stall_end, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS seconds
FROM p WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 60
