-- Current score and calibrated failure probability of drives of a known model.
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
calibrated AS (
  SELECT f.drive_id, f.model, c.score, c.score_date, o.outcome,
         c.score * (p.pi / p.rho)
         / (c.score * (p.pi / p.rho) + (1 - c.score) * ((1 - p.pi) / (1 - p.rho))) AS calibrated
  FROM fleet f JOIN priors p ON f.model = p.model
  JOIN cur c ON c.drive_id = f.drive_id JOIN outcomes o ON o.drive_id = f.drive_id
)
SELECT drive_id, model, score, calibrated FROM calibrated
