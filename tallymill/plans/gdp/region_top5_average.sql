/* The mean of the five largest economies of every region, over the views of a GDP store.

   A name that is repeated on both sides would multiply in the join. No more than five of its rows
   on either side can reach the top five, so only those are joined. */

WITH economies AS (
    SELECT dataset_id, country, gdp,
           row_number() OVER (PARTITION BY dataset_id, country ORDER BY gdp DESC) AS copy_no
    FROM (SELECT *, if(abs(gdp_usd_billion) < double('inf'), gdp_usd_billion, NULL) AS gdp
          FROM gdp_current)
),
members AS (
    SELECT dataset_id, region_name, country, count(*) AS copies
    FROM region_members
    GROUP BY ALL
),
ranked AS (
    SELECT dataset_id, region_name, gdp, try_cast(gdp AS DECIMAL(32, 12)) AS exact_gdp,
           row_number() OVER (PARTITION BY dataset_id, region_name ORDER BY gdp DESC) AS rank_no
    FROM members JOIN economies USING (dataset_id, country)
    LATERAL VIEW explode(sequence(1, least(copies, 5))) places
    WHERE copy_no <= 5
)
-- Decimals keep a mean such as 1.005 on its tie. Values too large for them have no hundredths.
SELECT dataset_id, region_name,
       CASE WHEN count(exact_gdp) = count(gdp)
            THEN double(round(try_divide(sum(exact_gdp), count(exact_gdp)), 2))
            ELSE avg(gdp) END AS avg_gdp
FROM ranked
WHERE rank_no <= 5
GROUP BY dataset_id, region_name;
