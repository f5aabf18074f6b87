-- The latest version of every sale, with the usual spelling of its neighborhood and its impossible values.
WITH latest AS (
    SELECT * EXCLUDE (rn), lower(trim(nfc_normalize(Neighborhood), ' ')) AS place
    FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC) AS rn FROM house_sales)
    WHERE rn = 1
),
spelled AS (SELECT place, Neighborhood, COUNT(*) AS n FROM latest WHERE place IS NOT NULL GROUP BY ALL),
usual AS (SELECT place, first(Neighborhood ORDER BY n DESC, Neighborhood) AS spelling FROM spelled GROUP BY place)
SELECT latest.* EXCLUDE (place) REPLACE (spelling AS Neighborhood),
    list_filter([
        CASE WHEN LotArea <= 0 THEN 'LotArea' END,
        CASE WHEN SalePrice <= 0 THEN 'SalePrice' END,
        CASE WHEN YearBuilt > YrSold THEN 'YearBuilt' END
    ], lambda p: p IS NOT NULL) AS problems
FROM latest LEFT JOIN usual USING (place)
