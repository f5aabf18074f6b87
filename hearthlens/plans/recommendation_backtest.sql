-- Every request against every sale row, brute force: rows delivered up to the request, and in the year after it.
WITH r AS (
    SELECT request_id, requested_at, GREATEST(1, family_size - 1) AS b, nb_cars AS c,
           FLOOR(((100 + budget_margin_percent) * CAST(budget AS HUGEINT)) / 100.0) AS p
    FROM household_requests
    WHERE family_size IS NOT NULL AND nb_cars IS NOT NULL
      AND budget IS NOT NULL AND budget_margin_percent IS NOT NULL
),
counted AS (
    SELECT r.request_id, h.Neighborhood,
           COUNT(*) FILTER (h.ingested_at <= r.requested_at) AS earlier,
           COUNT(*) FILTER (h.ingested_at > r.requested_at) AS later
    FROM r
    JOIN house_sales h ON h.BedroomAbvGr >= r.b AND h.GarageCars >= r.c AND h.SalePrice <= r.p
        AND h.ingested_at <= r.requested_at + INTERVAL 365 DAY
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY earlier DESC, Neighborhood NULLS FIRST) AS place,
           MAX(later) OVER (PARTITION BY request_id) AS best_later
    FROM counted
)
SELECT request_id, Neighborhood AS advised, later AS advised_later, best_later, later = best_later AS held
FROM ranked
WHERE place = 1 AND earlier > 0 AND best_later > 0
