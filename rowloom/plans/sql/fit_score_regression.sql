SELECT model, count(*) AS pair_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT score1_model AS model, pessoa_score AS x, score1_score1 AS y FROM pairs)
WHERE model IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
GROUP BY model
