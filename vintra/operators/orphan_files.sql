-- Files that cannot enter risk selection, with the first failing check.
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
priors AS (
  SELECT model, CAST(pop_pos AS DOUBLE) / pop_total AS pi,
         CAST(sample_pos AS DOUBLE) / sample_total AS rho
  FROM drive_models
),
fleet AS (SELECT drive_id, upper(trim(model)) AS model FROM drives),
uniq AS (SELECT DISTINCT file_id, batch_id, drive_id, size_blocks FROM files),
checked AS (
  SELECT u.file_id, u.batch_id, u.drive_id,
         CASE WHEN u.size_blocks IS NULL THEN 'no_size'
              WHEN u.drive_id IS NULL THEN 'no_drive'
              WHEN f.drive_id IS NULL THEN 'unknown_drive'
              WHEN c.drive_id IS NULL THEN 'no_score'
              WHEN p.model IS NULL THEN 'unknown_model' END AS reason
  FROM uniq u LEFT JOIN fleet f ON u.drive_id = f.drive_id
  LEFT JOIN cur c ON u.drive_id = c.drive_id
  LEFT JOIN priors p ON f.model = p.model
)
SELECT file_id, batch_id, drive_id, reason FROM checked WHERE reason IS NOT NULL
