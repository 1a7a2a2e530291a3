-- Pages and milliseconds since the previous sample (first: since the recovered start) and their rate.
WITH s AS ({samples}),
st AS ({recover_run_start}),
p AS (
  SELECT s.run_id, s.ts, s.total_pages,
         total_pages - coalesce(lag(total_pages) OVER w, 0) AS cycle_pages,
         epoch_ms(s.ts) - epoch_ms(coalesce(lag(s.ts) OVER w, st.start_ts)) AS elapsed_ms
  FROM s LEFT JOIN st USING (run_id)
  WINDOW w AS (PARTITION BY s.run_id ORDER BY s.ts, s.total_pages)
)
SELECT run_id, ts, cycle_pages, elapsed_ms, CASE WHEN elapsed_ms <> 0 THEN 1000.0 * cycle_pages / elapsed_ms END AS pages_ps FROM p
