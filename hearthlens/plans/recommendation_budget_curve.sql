-- Suiting rows per budget rung and neighborhood, family of 5, 2 cars, 10 percent margin.
WITH ladder(budget) AS (
    VALUES (100000), (150000), (170000), (200000), (250000), (300000), (400000), (500000)
)
SELECT CAST(l.budget AS BIGINT) AS budget, h.Neighborhood, COUNT(*) AS "count"
FROM house_sales h
JOIN ladder l ON h.SalePrice <= (110 * l.budget) // 100
WHERE h.BedroomAbvGr >= 4 AND h.GarageCars >= 2
GROUP BY 1, 2
