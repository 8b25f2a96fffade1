-- Per batch: distinct files, their total size, first creation and last registration.
WITH uniq AS (SELECT DISTINCT * FROM files)
SELECT batch_id, CAST(COUNT(*) AS BIGINT) AS n_files,
       CAST(COALESCE(SUM(size_blocks), 0) AS BIGINT) AS total_blocks,
       MIN(created_at) AS first_created_at, MAX(registered_at) AS last_registered_at
FROM uniq GROUP BY batch_id
