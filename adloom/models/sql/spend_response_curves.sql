SELECT platform, ad_id, count(*) AS points, regr_intercept(ln(clicks), ln(spend)) AS intercept,
    regr_slope(ln(clicks), ln(spend)) AS elasticity,
    if(count(DISTINCT clicks) > 1, regr_r2(ln(clicks), ln(spend)), NULL) AS r_squared
FROM staged_ads
WHERE currency = 'USD' AND spend > 0 AND clicks > 0
GROUP BY platform, ad_id
HAVING count(*) >= 10 AND count(DISTINCT spend) > 1
