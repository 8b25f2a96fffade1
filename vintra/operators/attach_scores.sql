-- Each file with its drive's current score, the score's date and the drive's outcome.
WITH cur AS (
  SELECT drive_id, score_date, loaded_at, score FROM (
    SELECT drive_id, score_date, loaded_at, score,
           ROW_NUMBER() OVER (PARTITION BY drive_id
                              ORDER BY score_date DESC, loaded_at DESC, score DESC) AS rn
    FROM drive_scores WHERE score IS NOT NULL) x
  WHERE rn = 1
),
outcomes AS (
  SELECT drive_id, MAX(CASE WHEN failed = 1 THEN 1 ELSE 0 END) AS outcome
  FROM drive_scores GROUP BY drive_id
),
uniq AS (SELECT DISTINCT file_id, batch_id, drive_id FROM files)
SELECT u.file_id, u.batch_id, u.drive_id, c.score, c.score_date,
       CASE WHEN c.score IS NOT NULL THEN o.outcome END AS outcome,
       c.score IS NOT NULL AS matched
FROM uniq u LEFT JOIN cur c ON u.drive_id = c.drive_id
LEFT JOIN outcomes o ON u.drive_id = o.drive_id
