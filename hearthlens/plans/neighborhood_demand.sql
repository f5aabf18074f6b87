-- Every request against every sale row, brute force: each suited request is shared out evenly over the rows suiting it.
WITH r AS (
    SELECT request_id, GREATEST(1, family_size - 1) AS b, nb_cars AS c,
           FLOOR(((100 + budget_margin_percent) * CAST(budget AS HUGEINT)) / 100.0) AS p
    FROM household_requests
    WHERE family_size IS NOT NULL AND nb_cars IS NOT NULL
      AND budget IS NOT NULL AND budget_margin_percent IS NOT NULL
),
suiting AS (
    SELECT r.request_id, h.Neighborhood, COUNT(*) AS n
    FROM r
    JOIN house_sales h ON h.BedroomAbvGr >= r.b AND h.GarageCars >= r.c AND h.SalePrice <= r.p
    GROUP BY 1, 2
),
shared AS (SELECT *, n / SUM(n) OVER (PARTITION BY request_id) AS share FROM suiting),
wanted AS (SELECT Neighborhood, COUNT(*) AS households, SUM(share) AS demand FROM shared GROUP BY 1),
sold AS (SELECT Neighborhood, COUNT(*) AS sales FROM house_sales GROUP BY 1)
SELECT sold.Neighborhood, sales, COALESCE(households, 0) AS households, COALESCE(demand, 0.0) AS demand,
       COALESCE(demand, 0.0) / sales AS demand_per_sale
FROM sold LEFT JOIN wanted ON sold.Neighborhood IS NOT DISTINCT FROM wanted.Neighborhood
