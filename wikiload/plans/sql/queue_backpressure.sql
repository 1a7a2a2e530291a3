-- Share of each run's samples with the queue at or above 10,000 rows.
WITH s AS ({samples})
SELECT run_id, count(*)::BIGINT AS samples, count(*) FILTER (WHERE queue_length >= 10000)::BIGINT AS full_samples,
       count(*) FILTER (WHERE queue_length >= 10000) / count(*) AS full_share, max(queue_length) AS peak_queue
FROM s WHERE queue_length IS NOT NULL GROUP BY run_id
