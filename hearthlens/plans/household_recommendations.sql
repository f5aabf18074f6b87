-- Every request against every sale row, brute force: suiting rows per request and neighborhood.
WITH r AS (
    SELECT request_id, GREATEST(1, family_size - 1) AS b, nb_cars AS c,
           FLOOR(((100 + budget_margin_percent) * CAST(budget AS HUGEINT)) / 100.0) AS p
    FROM household_requests
    WHERE family_size IS NOT NULL AND nb_cars IS NOT NULL
      AND budget IS NOT NULL AND budget_margin_percent IS NOT NULL
)
SELECT r.request_id, h.Neighborhood, COUNT(*) AS "count"
FROM r
JOIN house_sales h ON h.BedroomAbvGr >= r.b AND h.GarageCars >= r.c AND h.SalePrice <= r.p
GROUP BY 1, 2
