-- Each drive's normalized model and its priors; known says whether the model has priors.
WITH priors AS (
  SELECT model, CAST(pop_pos AS DOUBLE) / pop_total AS pi,
         CAST(sample_pos AS DOUBLE) / sample_total AS rho
  FROM drive_models
),
fleet AS (SELECT drive_id, upper(trim(model)) AS model FROM drives)
SELECT f.drive_id, f.model, p.pi, p.rho, p.model IS NOT NULL AS known
FROM fleet f LEFT JOIN priors p ON f.model = p.model
