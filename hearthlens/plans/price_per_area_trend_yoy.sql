-- Mean price per lot square foot by neighborhood and year, with last calendar year's value.
WITH m AS (
    SELECT Neighborhood, YrSold, AVG(SalePrice / NULLIF(LotArea, 0)) AS avg_price_per_sqft
    FROM house_sales
    GROUP BY 1, 2
)
SELECT a.Neighborhood, a.YrSold, a.avg_price_per_sqft, b.avg_price_per_sqft AS prev_avg,
       a.avg_price_per_sqft / NULLIF(b.avg_price_per_sqft, 0) - 1 AS change
FROM m a
LEFT JOIN m b ON a.Neighborhood IS NOT DISTINCT FROM b.Neighborhood AND b.YrSold = a.YrSold - 1
