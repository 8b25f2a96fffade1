-- The ceil(0.2 n) graded valid samples with the smallest (u, sample_id) are the test split.
WITH graded AS (
  SELECT DISTINCT * FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
    AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
    AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
    AND sulphates IS NOT NULL AND alcohol IS NOT NULL
    AND quality IS NOT NULL
),
drawn AS (SELECT sample_id, CAST('0x' || substr(md5('57104:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS u FROM graded),
ranked AS (
  SELECT sample_id, u, ROW_NUMBER() OVER (ORDER BY u, sample_id) AS r, COUNT(*) OVER () AS n
  FROM drawn
)
SELECT sample_id, u, CASE WHEN r <= CEIL(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM ranked
