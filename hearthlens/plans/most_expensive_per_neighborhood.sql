-- The three dearest priced rows of each neighborhood.
SELECT Neighborhood, rank, Id, SalePrice, ingested_at
FROM (
    SELECT Neighborhood, Id, SalePrice, ingested_at,
           CAST(row_number() OVER (PARTITION BY Neighborhood
                                   ORDER BY SalePrice DESC, Id, ingested_at) AS INTEGER) AS rank
    FROM house_sales
    WHERE SalePrice IS NOT NULL
)
WHERE rank <= 3
