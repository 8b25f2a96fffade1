-- Samples with a missing measurement, the missing names in column order, and whether graded.
WITH s AS (SELECT DISTINCT * FROM wine_samples),
listed AS (
  SELECT sample_id, quality,
         concat_ws(',',
           CASE WHEN fixed_acidity IS NULL THEN 'fixed_acidity' END,
           CASE WHEN volatile_acidity IS NULL THEN 'volatile_acidity' END,
           CASE WHEN citric_acid IS NULL THEN 'citric_acid' END,
           CASE WHEN residual_sugar IS NULL THEN 'residual_sugar' END,
           CASE WHEN chlorides IS NULL THEN 'chlorides' END,
           CASE WHEN free_sulfur_dioxide IS NULL THEN 'free_sulfur_dioxide' END,
           CASE WHEN total_sulfur_dioxide IS NULL THEN 'total_sulfur_dioxide' END,
           CASE WHEN density IS NULL THEN 'density' END,
           CASE WHEN ph IS NULL THEN 'ph' END,
           CASE WHEN sulphates IS NULL THEN 'sulphates' END,
           CASE WHEN alcohol IS NULL THEN 'alcohol' END) AS missing_columns,
         CAST((fixed_acidity IS NULL) AS INTEGER) + CAST((volatile_acidity IS NULL) AS INTEGER)
         + CAST((citric_acid IS NULL) AS INTEGER) + CAST((residual_sugar IS NULL) AS INTEGER)
         + CAST((chlorides IS NULL) AS INTEGER) + CAST((free_sulfur_dioxide IS NULL) AS INTEGER)
         + CAST((total_sulfur_dioxide IS NULL) AS INTEGER) + CAST((density IS NULL) AS INTEGER)
         + CAST((ph IS NULL) AS INTEGER) + CAST((sulphates IS NULL) AS INTEGER)
         + CAST((alcohol IS NULL) AS INTEGER) AS n_missing
  FROM s
)
SELECT sample_id, CAST(n_missing AS INTEGER) AS n_missing, missing_columns,
       quality IS NOT NULL AS graded
FROM listed WHERE n_missing > 0
