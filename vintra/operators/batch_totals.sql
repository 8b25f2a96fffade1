-- Size, file count and failed-file count per batch.
WITH uniq AS (SELECT DISTINCT * FROM files),
failed AS (SELECT DISTINCT drive_id FROM drive_scores WHERE failed = 1)
SELECT u.batch_id, MIN(u.workload) AS workload, CAST(COUNT(*) AS BIGINT) AS n_files,
       CAST(COUNT(u.size_blocks) AS BIGINT) AS n_sized,
       CAST(COALESCE(SUM(u.size_blocks), 0) AS BIGINT) AS total_blocks,
       CAST(COALESCE(SUM(u.size_blocks * u.block_bytes), 0) AS BIGINT) AS total_bytes,
       CAST(COUNT(f.drive_id) AS BIGINT) AS failed_files
FROM uniq u LEFT JOIN failed f ON u.drive_id = f.drive_id
GROUP BY u.batch_id
