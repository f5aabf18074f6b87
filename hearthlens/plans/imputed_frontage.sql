-- Marker rows with a donor group, frontage = area / mean donor ratio of the group.
WITH donors AS (
    SELECT LotConfig, LotShape,
           AVG(LotArea / NULLIF(TRY_CAST(regexp_extract(LotFrontage,
               '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE), 0)) AS ratio
    FROM house_sales
    WHERE LotFrontage <> 'NA' AND LotConfig IS NOT NULL AND LotShape IS NOT NULL
    GROUP BY 1, 2
)
SELECT h.* REPLACE (h.LotArea / NULLIF(d.ratio, 0) AS LotFrontage)
FROM house_sales h
JOIN donors d ON h.LotConfig = d.LotConfig AND h.LotShape = d.LotShape
WHERE h.LotFrontage = 'NA'
