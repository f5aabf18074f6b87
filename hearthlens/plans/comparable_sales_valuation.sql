-- Every sale paired with all its candidates; the five nearest in living area give the estimate.
WITH latest AS (
    SELECT *, 12 * YrSold + MoSold AS month
    FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC) AS rn FROM house_sales)
    WHERE rn = 1
),
nearest AS (
    SELECT s.Id, c.SalePrice AS price
    FROM latest AS s JOIN latest AS c
        ON s.Neighborhood = c.Neighborhood AND s.BldgType = c.BldgType AND c.month BETWEEN s.month - 12 AND s.month - 1
    WHERE c.SalePrice IS NOT NULL AND c.GrLivArea IS NOT NULL AND s.GrLivArea IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.Id ORDER BY abs(s.GrLivArea - c.GrLivArea), c.month DESC, c.Id) <= 5
),
valued AS (SELECT Id, COUNT(*) AS n, median(price) AS estimate FROM nearest GROUP BY Id)
SELECT Id, SalePrice, CAST(coalesce(n, 0) AS INTEGER) AS comparables, estimate, SalePrice / nullif(estimate, 0) AS price_ratio
FROM latest LEFT JOIN valued USING (Id)
