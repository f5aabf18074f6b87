-- Sale ids delivered at more than one time, with their first and latest price.
WITH firsts AS (
    SELECT Id, ingested_at, SalePrice,
           row_number() OVER (PARTITION BY Id ORDER BY ingested_at ASC) AS up,
           row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC) AS down
    FROM house_sales
),
per_id AS (
    SELECT Id, COUNT(DISTINCT ingested_at) AS deliveries, MIN(ingested_at) AS first_at,
           MAX(ingested_at) AS latest_at,
           MAX(SalePrice) FILTER (WHERE up = 1) AS first_price,
           MAX(SalePrice) FILTER (WHERE down = 1) AS latest_price
    FROM firsts
    GROUP BY Id
)
SELECT Id, deliveries, first_at, latest_at, first_price, latest_price,
       latest_price - first_price AS price_change
FROM per_id
WHERE deliveries > 1
