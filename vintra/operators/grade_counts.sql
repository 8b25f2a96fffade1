-- Valid samples per grade (null grade as its own row) and each grade's share of graded ones.
WITH valid AS (
  SELECT DISTINCT * FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
    AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
    AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
    AND sulphates IS NOT NULL AND alcohol IS NOT NULL
),
counts AS (SELECT quality, COUNT(*) AS n FROM valid GROUP BY quality)
SELECT quality, CAST(n AS BIGINT) AS n,
       CASE WHEN quality IS NOT NULL
            THEN n / (SELECT SUM(n) FROM counts WHERE quality IS NOT NULL) END AS share
FROM counts
