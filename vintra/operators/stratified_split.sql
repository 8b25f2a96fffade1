-- Exact stratified 20% test split: per-grade floor quotas, leftovers by largest remainder.
WITH graded AS (
  SELECT DISTINCT * FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
    AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
    AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
    AND sulphates IS NOT NULL AND alcohol IS NOT NULL
    AND quality IS NOT NULL
),
drawn AS (SELECT sample_id, quality, CAST('0x' || substr(md5('57104:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS u FROM graded),
per_grade AS (SELECT quality, COUNT(*) AS nc FROM drawn GROUP BY quality),
totals AS (SELECT SUM(nc) AS n, CAST(CEIL(0.2 * SUM(nc)) AS BIGINT) AS m FROM per_grade),
base AS (
  SELECT p.quality, p.nc * t.m // t.n AS fl, p.nc * t.m - (p.nc * t.m // t.n) * t.n AS rem, t.m
  FROM per_grade p, totals t
),
quota AS (
  SELECT quality,
         fl + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, quality)
                        <= m - SUM(fl) OVER () THEN 1 ELSE 0 END AS q
  FROM base
),
ranked AS (
  SELECT d.sample_id, d.quality,
         ROW_NUMBER() OVER (PARTITION BY d.quality ORDER BY d.u, d.sample_id) AS r
  FROM drawn d
)
SELECT r.sample_id, r.quality, CASE WHEN r.r <= q.q THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q ON r.quality = q.quality
