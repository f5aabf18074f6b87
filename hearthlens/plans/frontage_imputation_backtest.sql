-- Leave-one-id-out error of the group-ratio estimate, computed pair by pair, brute force.
WITH parsed AS (
    SELECT LotConfig, LotShape, Id, LotArea,
           TRY_CAST(regexp_extract(LotFrontage,
               '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE) AS f
    FROM house_sales
    WHERE LotFrontage IS NOT NULL AND LotFrontage <> 'NA'
      AND LotConfig IS NOT NULL AND LotShape IS NOT NULL
),
scored AS (
    SELECT *, LotArea / NULLIF(f, 0) AS r FROM parsed WHERE LotArea / NULLIF(f, 0) > 0
),
predicted AS (
    SELECT a.LotConfig, a.LotShape, a.LotArea, a.f,
           (SELECT AVG(b.r) FROM scored b
            WHERE b.LotConfig = a.LotConfig AND b.LotShape = a.LotShape AND b.Id <> a.Id) AS loo
    FROM scored a
)
SELECT LotConfig, LotShape, COUNT(*) AS predicted, AVG(ABS(LotArea / loo - f) / f) AS mean_abs_pct_error
FROM predicted
WHERE loo IS NOT NULL
GROUP BY 1, 2
