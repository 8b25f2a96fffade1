-- MSE, RMSE, R^2 about the rows' own mean, MAE and 100 - MAPE of the stand-in prediction.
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
stats AS (
  SELECT COUNT(*) AS n, SUM((prediction - quality) * (prediction - quality)) AS sse,
         VAR_POP(CAST(quality AS DOUBLE)) * COUNT(*) AS sst,
         AVG(ABS(prediction - quality)) AS mae,
         AVG(CASE WHEN quality <> 0 THEN 100.0 * ABS(prediction - quality) / quality END) AS mape,
         COUNT(*) FILTER (WHERE quality = 0) AS n_zero_label
  FROM scored
)
SELECT CAST(n AS BIGINT) AS n, sse / n AS mse, -(sse / n) AS neg_mse, SQRT(sse / n) AS rmse,
       CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2, mae, 100.0 - mape AS accuracy,
       CAST(n_zero_label AS BIGINT) AS n_zero_label
FROM stats
