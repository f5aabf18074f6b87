-- Every row with frontage as a number: parsed when known, estimated for marker rows.
WITH donors AS (
    SELECT LotConfig, LotShape,
           AVG(LotArea / NULLIF(TRY_CAST(regexp_extract(LotFrontage,
               '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE), 0)) AS ratio
    FROM house_sales
    WHERE LotFrontage <> 'NA' AND LotConfig IS NOT NULL AND LotShape IS NOT NULL
    GROUP BY 1, 2
)
SELECT h.* REPLACE (
           CASE WHEN h.LotFrontage IS NULL THEN NULL
                WHEN h.LotFrontage <> 'NA' THEN TRY_CAST(regexp_extract(h.LotFrontage,
                    '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE)
                WHEN d.LotConfig IS NOT NULL THEN h.LotArea / NULLIF(d.ratio, 0)
           END AS LotFrontage),
       COALESCE(h.LotFrontage = 'NA' AND d.LotConfig IS NOT NULL, false) AS frontage_imputed
FROM house_sales h
LEFT JOIN donors d ON h.LotConfig = d.LotConfig AND h.LotShape = d.LotShape
