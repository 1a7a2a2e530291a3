-- Every log line parsed, ok false with null values for malformed lines.
WITH p AS ({parsed_lines})
SELECT run_id, line_no, ts, pages_ps, tot_ps, total_pages, cycle_pages, queue_length, ok FROM p
