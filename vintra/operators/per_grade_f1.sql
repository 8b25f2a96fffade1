-- Precision, recall and F1 of rounded stand-in predictions for every grade seen on either side.
WITH scored AS (
  SELECT sample_id, quality, 2.6 + 0.31 * alcohol AS prediction,
         CAST(ROUND(2.6 + 0.31 * alcohol) AS INTEGER) AS g
  FROM (SELECT DISTINCT * FROM wine_samples
  WHERE fixed_acidity IS NOT NULL AND volatile_acidity IS NOT NULL AND citric_acid IS NOT NULL
    AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sulfur_dioxide IS NOT NULL
    AND total_sulfur_dioxide IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL
    AND sulphates IS NOT NULL AND alcohol IS NOT NULL
    AND quality IS NOT NULL) graded
),
classes AS (
  SELECT grade, SUM(s) AS support, SUM(p) AS predicted, SUM(t) AS true_positive FROM (
    SELECT quality AS grade, 1 AS s, 0 AS p, CASE WHEN quality = g THEN 1 ELSE 0 END AS t FROM scored
    UNION ALL
    SELECT g AS grade, 0 AS s, 1 AS p, 0 AS t FROM scored
  ) x GROUP BY grade
)
SELECT CAST(grade AS INTEGER) AS grade, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted, CAST(true_positive AS BIGINT) AS true_positive,
       CASE WHEN predicted > 0 THEN true_positive / predicted END AS precision,
       CASE WHEN support > 0 THEN true_positive / support END AS recall,
       2.0 * true_positive / (support + predicted) AS f1
FROM classes
