-- Five contiguous folds of graded valid samples in (u, sample_id) order; the first n % 5 are larger.
WITH graded AS (
  SELECT DISTINCT * FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
    AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
    AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
    AND sulphates IS NOT NULL AND alcohol IS NOT NULL
    AND quality IS NOT NULL
),
ranked AS (
  SELECT sample_id, ROW_NUMBER() OVER (ORDER BY CAST('0x' || substr(md5('57104:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0, sample_id) AS r,
         COUNT(*) OVER () AS n
  FROM graded
),
sized AS (SELECT sample_id, r, n // 5 AS q, n % 5 AS rem FROM ranked)
SELECT sample_id,
       CAST(CASE WHEN r <= rem * (q + 1) THEN (r - 1) // (q + 1)
                 ELSE rem + (r - 1 - rem * (q + 1)) // q END AS INTEGER) AS fold
FROM sized
