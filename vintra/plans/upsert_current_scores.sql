-- Current row, failure flag and distinct-row count of every drive with a score.
WITH rows AS (SELECT DISTINCT * FROM drive_scores),
cur AS (
  SELECT drive_id, score_date, score, loaded_at FROM (
    SELECT drive_id, score_date, score, loaded_at,
           ROW_NUMBER() OVER (PARTITION BY drive_id
                              ORDER BY score_date DESC, loaded_at DESC, score DESC) AS rn
    FROM rows WHERE score IS NOT NULL) x
  WHERE rn = 1
),
per_drive AS (
  SELECT drive_id, MAX(CASE WHEN failed = 1 THEN 1 ELSE 0 END) AS failed_ever,
         COUNT(*) AS n_rows
  FROM rows GROUP BY drive_id
)
SELECT c.drive_id, c.score_date, c.score, c.loaded_at, p.failed_ever, CAST(p.n_rows AS BIGINT) AS n_rows
FROM cur c JOIN per_drive p ON c.drive_id = p.drive_id
