SELECT
    platform,
    count(*) AS observations,
    if(count(*) >= 3 AND count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
    avg(y) - elasticity * avg(x) AS intercept,
    if(elasticity IS NOT NULL AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM (
    SELECT platform, ln(clicks) AS y, ln(spend_idr) AS x
    FROM stg_marketing_performance
    WHERE platform IS NOT NULL AND clicks > 0 AND spend_idr > 0
)
GROUP BY platform
