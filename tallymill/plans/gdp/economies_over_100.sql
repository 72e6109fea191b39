/* The economies strictly above 100 billion dollars, largest first, over the views of a GDP store. */

SELECT dataset_id, country, gdp_usd_billion
FROM gdp_current
WHERE gdp_usd_billion > 100 AND gdp_usd_billion < double('inf')
ORDER BY dataset_id, gdp_usd_billion DESC, country;
