SELECT DISTINCT ON (run_id, ts) run_id, ts, pages_ps, tot_ps, total_pages, cycle_pages, queue_length
FROM ({parsed_lines}) WHERE ok
