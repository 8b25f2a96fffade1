-- Samples with equal measurements form a group; whole groups go to the test split, in the order of their draws,
-- until it has ceil(0.2 n) samples.
WITH graded AS (
  SELECT DISTINCT * FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
    AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
    AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
    AND sulphates IS NOT NULL AND alcohol IS NOT NULL
    AND quality IS NOT NULL
),
grouped AS (
  SELECT sample_id, MIN(sample_id) OVER (
    PARTITION BY fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
                 total_sulfur_dioxide, density, ph, sulphates, alcohol) AS group_id
  FROM graded
),
drawn AS (
  SELECT group_id, COUNT(*) AS size,
         CAST('0x' || substr(md5('57104:' || CAST(group_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS u
  FROM grouped GROUP BY group_id
),
placed AS (
  SELECT group_id, SUM(size) OVER (ORDER BY u, group_id) - size AS before, SUM(size) OVER () AS n
  FROM drawn
)
SELECT sample_id, group_id, CASE WHEN before < CEIL(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM grouped JOIN placed USING (group_id)
