-- Observed failure rate of scored drives per model beside the model's prior rates.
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
per_model AS (
  SELECT f.model, COUNT(*) AS n_drives, SUM(o.outcome) AS failed_drives
  FROM fleet f JOIN cur c ON f.drive_id = c.drive_id JOIN outcomes o ON f.drive_id = o.drive_id
  GROUP BY f.model
)
SELECT p.model, CAST(COALESCE(m.n_drives, 0) AS BIGINT) AS n_drives,
       CAST(COALESCE(m.failed_drives, 0) AS BIGINT) AS failed_drives,
       CAST(m.failed_drives AS DOUBLE) / m.n_drives AS observed_rate,
       p.pi AS prior_rate, p.rho AS sample_rate
FROM priors p LEFT JOIN per_model m ON p.model = m.model
