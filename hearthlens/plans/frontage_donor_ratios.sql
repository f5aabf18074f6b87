-- Per configuration and shape: donors, donors with a ratio, mean area-to-frontage ratio.
SELECT LotConfig, LotShape, COUNT(*) AS donors, COUNT(r) AS rated_donors, AVG(r) AS avg_ratio
FROM (
    SELECT LotConfig, LotShape,
           LotArea / NULLIF(TRY_CAST(regexp_extract(LotFrontage,
               '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE), 0) AS r
    FROM house_sales
    WHERE LotFrontage IS NOT NULL AND LotFrontage <> 'NA'
      AND LotConfig IS NOT NULL AND LotShape IS NOT NULL
)
GROUP BY 1, 2
