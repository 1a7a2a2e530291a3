-- Consecutive distinct event times of one worker of a run more than 60 s
-- apart; run_stalled when no event of the run falls strictly inside the gap.
WITH t AS (SELECT DISTINCT run_id, worker, ts FROM load_events),
p AS (SELECT run_id, worker, lag(ts) OVER (PARTITION BY run_id, worker ORDER BY ts) AS prev_ts, ts FROM t),
g AS (
  SELECT run_id, worker, prev_ts AS stall_start, ts AS stall_end, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS seconds
  FROM p WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 60
)
SELECT g.run_id, g.worker, g.stall_start, g.stall_end, g.seconds,
  NOT EXISTS (
    SELECT 1 FROM load_events e WHERE e.run_id = g.run_id AND e.ts > g.stall_start AND e.ts < g.stall_end
  ) AS run_stalled
FROM g
