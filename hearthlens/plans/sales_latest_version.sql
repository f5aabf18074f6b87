-- The row with the latest delivery time of every sale id.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC) AS rn
    FROM house_sales
)
WHERE rn = 1
