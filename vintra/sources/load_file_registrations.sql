-- One row per file with the usable flag (drive and size both known).
SELECT DISTINCT file_id, batch_id, workload, drive_id, size_blocks, block_bytes, path,
       created_at, registered_at, drive_id IS NOT NULL AND size_blocks IS NOT NULL AS usable
FROM files
