-- Total pages per sample and pages added since the previous sample of the run.
WITH s AS ({samples})
SELECT run_id, ts, total_pages, total_pages - coalesce(lag(total_pages) OVER (PARTITION BY run_id ORDER BY ts, total_pages), 0) AS delta_pages
FROM s ORDER BY run_id, ts
