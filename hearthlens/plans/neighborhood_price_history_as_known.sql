-- For every month, the latest version of each sale delivered by its end, summed up per neighborhood.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', MIN(ingested_at)), date_trunc('month', MAX(ingested_at)), INTERVAL 1 MONTH)) AS month
    FROM house_sales
),
known AS (
    SELECT month, Id, max_by(struct_pack(n := Neighborhood, p := SalePrice), ingested_at) AS v
    FROM months JOIN house_sales ON ingested_at < month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT last_day(month) AS month_end, v.n AS Neighborhood, COUNT(*) AS sales, AVG(v.p) AS avg_price
FROM known
GROUP BY ALL
