-- Whether each batch's unverified per-bit error rate meets the target at each factor.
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
),
uniq AS (SELECT DISTINCT * FROM files),
eligible AS (
  SELECT u.file_id, u.batch_id, u.workload, u.drive_id, u.size_blocks, c.model, c.outcome,
         c.calibrated, c.calibrated * u.size_blocks / 2e10 AS risk
  FROM uniq u JOIN calibrated c ON u.drive_id = c.drive_id
  WHERE u.size_blocks IS NOT NULL
),
per_batch AS (
  SELECT batch_id, COUNT(*) AS n_files, SUM(size_blocks) AS t,
         SUM(CASE WHEN risk < 1 THEN ln(1 - risk) ELSE 0 END) AS lk,
         SUM(CASE WHEN risk < 1 THEN risk / (1 - risk) ELSE 0 END) AS od,
         SUM(CASE WHEN risk < 1 THEN 0 ELSE 1 END) AS ct
  FROM eligible GROUP BY batch_id
),
eone AS (
  SELECT batch_id, n_files, t,
         CASE WHEN ct = 0 THEN exp(lk) * od WHEN ct = 1 THEN exp(lk) ELSE 0 END AS exactly_one
  FROM per_batch
)
SELECT e.batch_id, f.factor, e.exactly_one / (8.0 * e.t) AS rate,
       e.t = 0 OR e.exactly_one / (8.0 * e.t) <= 1.1e-15 / f.factor AS within_budget
FROM eone e, (VALUES (1), (2), (10), (100)) f(factor)
