-- Each delivered row is a repeat, a superseded version or the latest version of its sale, which may be respelled.
WITH versions AS (
    SELECT Id, ingested_at, ANY_VALUE(Neighborhood) AS stored, COUNT(*) AS copies,
           ingested_at = MAX(ingested_at) OVER (PARTITION BY Id) AS is_latest,
           ANY_VALUE(LotArea) AS LotArea, ANY_VALUE(SalePrice) AS SalePrice, ANY_VALUE(YearBuilt) AS YearBuilt, ANY_VALUE(YrSold) AS YrSold
    FROM house_sales GROUP BY Id, ingested_at
),
latest AS (
    SELECT *, lower(trim(nfc_normalize(stored), ' ')) AS place,
           COALESCE(LotArea <= 0, false) OR COALESCE(SalePrice <= 0, false) OR COALESCE(YearBuilt > YrSold, false) AS is_unsound
    FROM versions WHERE is_latest
),
spelled AS (SELECT place, stored, COUNT(*) AS n FROM latest WHERE place IS NOT NULL GROUP BY ALL),
usual AS (SELECT place, first(stored ORDER BY n DESC, stored) AS spelling FROM spelled GROUP BY place),
curated AS (SELECT latest.stored, usual.spelling, is_unsound FROM latest LEFT JOIN usual USING (place)),
names AS (SELECT DISTINCT Neighborhood FROM house_sales),
delivered AS (
    SELECT stored, SUM(copies) AS delivered, SUM(copies - 1) AS repeats, COUNT(*) FILTER (NOT is_latest) AS superseded
    FROM versions GROUP BY 1
),
gone AS (SELECT stored, COUNT(*) FILTER (stored <> spelling) AS respelled_out FROM curated GROUP BY 1),
kept AS (
    SELECT spelling, COUNT(*) FILTER (stored <> spelling) AS respelled_in,
           COUNT(*) FILTER (is_unsound) AS unsound, COUNT(*) FILTER (NOT is_unsound) AS sound
    FROM curated GROUP BY 1
)
SELECT names.Neighborhood, CAST(delivered AS BIGINT) AS delivered, CAST(repeats AS BIGINT) AS repeats, superseded,
       COALESCE(respelled_out, 0) AS respelled_out, COALESCE(respelled_in, 0) AS respelled_in,
       COALESCE(unsound, 0) AS unsound, COALESCE(sound, 0) AS sound
FROM names
JOIN delivered ON delivered.stored IS NOT DISTINCT FROM names.Neighborhood
LEFT JOIN gone ON gone.stored IS NOT DISTINCT FROM names.Neighborhood
LEFT JOIN kept ON kept.spelling IS NOT DISTINCT FROM names.Neighborhood
