-- Count, nulls, mean, population stddev, min and max of every measurement and the grade.
WITH s AS (SELECT DISTINCT * FROM wine_samples)
SELECT 'fixed_acidity' AS feature, COUNT(fixed_acidity) AS n, COUNT(*) - COUNT(fixed_acidity) AS n_null,
       AVG(CAST(fixed_acidity AS DOUBLE)) AS mean, STDDEV_POP(CAST(fixed_acidity AS DOUBLE)) AS stddev_pop,
       CAST(MIN(fixed_acidity) AS DOUBLE) AS min_value, CAST(MAX(fixed_acidity) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'volatile_acidity' AS feature, COUNT(volatile_acidity) AS n, COUNT(*) - COUNT(volatile_acidity) AS n_null,
       AVG(CAST(volatile_acidity AS DOUBLE)) AS mean, STDDEV_POP(CAST(volatile_acidity AS DOUBLE)) AS stddev_pop,
       CAST(MIN(volatile_acidity) AS DOUBLE) AS min_value, CAST(MAX(volatile_acidity) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'citric_acid' AS feature, COUNT(citric_acid) AS n, COUNT(*) - COUNT(citric_acid) AS n_null,
       AVG(CAST(citric_acid AS DOUBLE)) AS mean, STDDEV_POP(CAST(citric_acid AS DOUBLE)) AS stddev_pop,
       CAST(MIN(citric_acid) AS DOUBLE) AS min_value, CAST(MAX(citric_acid) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'residual_sugar' AS feature, COUNT(residual_sugar) AS n, COUNT(*) - COUNT(residual_sugar) AS n_null,
       AVG(CAST(residual_sugar AS DOUBLE)) AS mean, STDDEV_POP(CAST(residual_sugar AS DOUBLE)) AS stddev_pop,
       CAST(MIN(residual_sugar) AS DOUBLE) AS min_value, CAST(MAX(residual_sugar) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'chlorides' AS feature, COUNT(chlorides) AS n, COUNT(*) - COUNT(chlorides) AS n_null,
       AVG(CAST(chlorides AS DOUBLE)) AS mean, STDDEV_POP(CAST(chlorides AS DOUBLE)) AS stddev_pop,
       CAST(MIN(chlorides) AS DOUBLE) AS min_value, CAST(MAX(chlorides) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'free_sulfur_dioxide' AS feature, COUNT(free_sulfur_dioxide) AS n, COUNT(*) - COUNT(free_sulfur_dioxide) AS n_null,
       AVG(CAST(free_sulfur_dioxide AS DOUBLE)) AS mean, STDDEV_POP(CAST(free_sulfur_dioxide AS DOUBLE)) AS stddev_pop,
       CAST(MIN(free_sulfur_dioxide) AS DOUBLE) AS min_value, CAST(MAX(free_sulfur_dioxide) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'total_sulfur_dioxide' AS feature, COUNT(total_sulfur_dioxide) AS n, COUNT(*) - COUNT(total_sulfur_dioxide) AS n_null,
       AVG(CAST(total_sulfur_dioxide AS DOUBLE)) AS mean, STDDEV_POP(CAST(total_sulfur_dioxide AS DOUBLE)) AS stddev_pop,
       CAST(MIN(total_sulfur_dioxide) AS DOUBLE) AS min_value, CAST(MAX(total_sulfur_dioxide) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'density' AS feature, COUNT(density) AS n, COUNT(*) - COUNT(density) AS n_null,
       AVG(CAST(density AS DOUBLE)) AS mean, STDDEV_POP(CAST(density AS DOUBLE)) AS stddev_pop,
       CAST(MIN(density) AS DOUBLE) AS min_value, CAST(MAX(density) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'ph' AS feature, COUNT(ph) AS n, COUNT(*) - COUNT(ph) AS n_null,
       AVG(CAST(ph AS DOUBLE)) AS mean, STDDEV_POP(CAST(ph AS DOUBLE)) AS stddev_pop,
       CAST(MIN(ph) AS DOUBLE) AS min_value, CAST(MAX(ph) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'sulphates' AS feature, COUNT(sulphates) AS n, COUNT(*) - COUNT(sulphates) AS n_null,
       AVG(CAST(sulphates AS DOUBLE)) AS mean, STDDEV_POP(CAST(sulphates AS DOUBLE)) AS stddev_pop,
       CAST(MIN(sulphates) AS DOUBLE) AS min_value, CAST(MAX(sulphates) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'alcohol' AS feature, COUNT(alcohol) AS n, COUNT(*) - COUNT(alcohol) AS n_null,
       AVG(CAST(alcohol AS DOUBLE)) AS mean, STDDEV_POP(CAST(alcohol AS DOUBLE)) AS stddev_pop,
       CAST(MIN(alcohol) AS DOUBLE) AS min_value, CAST(MAX(alcohol) AS DOUBLE) AS max_value FROM s
UNION ALL
SELECT 'quality' AS feature, COUNT(quality) AS n, COUNT(*) - COUNT(quality) AS n_null,
       AVG(CAST(quality AS DOUBLE)) AS mean, STDDEV_POP(CAST(quality AS DOUBLE)) AS stddev_pop,
       CAST(MIN(quality) AS DOUBLE) AS min_value, CAST(MAX(quality) AS DOUBLE) AS max_value FROM s
