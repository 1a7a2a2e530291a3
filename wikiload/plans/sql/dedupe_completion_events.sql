-- Each completion event once: copies of an event_id are identical rows.
SELECT DISTINCT event_id, run_id, worker, start_ts, ts, pages, arrived_at FROM load_events
