-- Per request, its three cheapest suiting rows, ties by id then delivery time.
WITH r AS (
    SELECT request_id, GREATEST(1, family_size - 1) AS b, nb_cars AS c,
           FLOOR(((100 + budget_margin_percent) * CAST(budget AS HUGEINT)) / 100.0) AS p
    FROM household_requests
    WHERE family_size IS NOT NULL AND nb_cars IS NOT NULL
      AND budget IS NOT NULL AND budget_margin_percent IS NOT NULL
)
SELECT request_id, rank, Id, Neighborhood, SalePrice
FROM (
    SELECT r.request_id, h.Id, h.Neighborhood, h.SalePrice,
           CAST(row_number() OVER (PARTITION BY r.request_id
                                   ORDER BY h.SalePrice, h.Id, h.ingested_at) AS INTEGER) AS rank
    FROM r
    JOIN house_sales h ON h.BedroomAbvGr >= r.b AND h.GarageCars >= r.c AND h.SalePrice <= r.p
)
WHERE rank <= 3
