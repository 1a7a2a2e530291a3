-- Interval rates per run in 100 pages-per-second buckets, with each bucket's share.
WITH ir AS ({interval_rate}), r AS (SELECT * FROM ir WHERE pages_ps IS NOT NULL),
b AS (SELECT run_id, (floor(pages_ps / 100) * 100)::DOUBLE AS bucket, count(*)::BIGINT AS samples FROM r GROUP BY ALL)
SELECT run_id, bucket, samples, samples / sum(samples) OVER (PARTITION BY run_id) AS share FROM b
