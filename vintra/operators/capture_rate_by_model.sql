-- Eligible, selected and failed files per drive model at factor 2, and the failures captured.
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
walk AS (
  SELECT e.*,
         ROW_NUMBER() OVER w AS pos,
         COUNT(*) OVER b AS n, SUM(size_blocks) OVER b AS t,
         SUM(CASE WHEN risk < 1 THEN ln(1 - risk) ELSE 0 END) OVER w AS lk,
         SUM(CASE WHEN risk < 1 THEN risk / (1 - risk) ELSE 0 END) OVER w AS od,
         SUM(CASE WHEN risk < 1 THEN 0 ELSE 1 END) OVER w AS ct
  FROM eligible e
  WINDOW w AS (PARTITION BY batch_id ORDER BY risk, file_id DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY batch_id)
),
resid AS (
  SELECT *, n - pos + 1 AS rank,
         CASE WHEN ct = 0 THEN exp(lk) * od WHEN ct = 1 THEN exp(lk) ELSE 0 END AS e_walk
  FROM walk
),
keeps AS (
  SELECT r.batch_id, f.factor,
         COALESCE(MAX(CASE WHEN r.t = 0 OR r.e_walk / (8.0 * r.t) <= 1.1e-15 / f.factor
                           THEN r.pos END), 0) AS keep
  FROM resid r, (VALUES (2)) f(factor)
  GROUP BY r.batch_id, f.factor
)
SELECT r.model, CAST(COUNT(*) AS BIGINT) AS eligible_files,
       CAST(SUM(CASE WHEN r.pos > k.keep THEN 1 ELSE 0 END) AS BIGINT) AS selected_files,
       CAST(SUM(CASE WHEN r.outcome = 1 THEN 1 ELSE 0 END) AS BIGINT) AS failed_files,
       CAST(SUM(CASE WHEN r.outcome = 1 AND r.pos > k.keep THEN 1 ELSE 0 END) AS BIGINT) AS captured,
       CASE WHEN SUM(CASE WHEN r.outcome = 1 THEN 1 ELSE 0 END) = 0 THEN 1.0
            ELSE CAST(SUM(CASE WHEN r.outcome = 1 AND r.pos > k.keep THEN 1 ELSE 0 END) AS DOUBLE)
                 / SUM(CASE WHEN r.outcome = 1 THEN 1 ELSE 0 END) END AS capture_rate
FROM resid r JOIN keeps k ON r.batch_id = k.batch_id
GROUP BY r.model
