-- Marker rows estimated from their configuration-and-shape ratio, else their configuration's.
WITH donors AS (
    SELECT LotConfig, LotShape,
           LotArea / NULLIF(TRY_CAST(regexp_extract(LotFrontage,
               '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE), 0) AS r
    FROM house_sales
    WHERE LotFrontage IS NOT NULL AND LotFrontage <> 'NA'
),
pair AS (
    SELECT LotConfig, LotShape, AVG(r) AS pr FROM donors
    WHERE LotConfig IS NOT NULL AND LotShape IS NOT NULL GROUP BY 1, 2
),
config AS (
    SELECT LotConfig, AVG(r) AS cr FROM donors WHERE LotConfig IS NOT NULL GROUP BY 1
),
x AS (
    SELECT h.Id, h.ingested_at, h.LotConfig, h.LotShape, h.LotArea, p.pr, c.cr,
           p.pr IS NOT NULL AND p.pr <> 0 AS pair_ok
    FROM house_sales h
    LEFT JOIN pair p ON h.LotConfig = p.LotConfig AND h.LotShape = p.LotShape
    LEFT JOIN config c ON h.LotConfig = c.LotConfig
    WHERE h.LotFrontage = 'NA' AND h.LotConfig IS NOT NULL
)
SELECT Id, ingested_at, LotConfig, LotShape, LotArea,
       CASE WHEN pair_ok THEN LotArea / pr ELSE LotArea / cr END AS LotFrontage,
       CASE WHEN pair_ok THEN 'pair' ELSE 'config' END AS level
FROM x
WHERE pair_ok OR (cr IS NOT NULL AND cr <> 0)
