-- Graded samples per (true grade, rounded stand-in prediction).
WITH scored AS (
  SELECT sample_id, quality, 2.6 + 0.31 * alcohol AS prediction,
         CAST(ROUND(2.6 + 0.31 * alcohol) AS INTEGER) AS g
  FROM (SELECT DISTINCT * FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
    AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
    AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
    AND sulphates IS NOT NULL AND alcohol IS NOT NULL
    AND quality IS NOT NULL) graded
)
SELECT quality, g AS predicted_grade, CAST(COUNT(*) AS BIGINT) AS n
FROM scored GROUP BY quality, g
