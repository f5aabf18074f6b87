-- Neighborhood spellings folded by trimming spaces, Unicode NFC and lower case.
WITH spelled AS (
    SELECT Neighborhood, COUNT(*) AS n FROM house_sales GROUP BY 1
),
folded AS (
    SELECT Neighborhood, n, lower(nfc_normalize(trim(Neighborhood, ' '))) AS k FROM spelled
),
grouped AS (
    SELECT first(Neighborhood ORDER BY n DESC, Neighborhood ASC NULLS FIRST) AS Neighborhood,
           COUNT(*) AS spellings, CAST(SUM(n) AS BIGINT) AS total, CAST(SUM(n) - MAX(n) AS BIGINT) AS variant_rows
    FROM folded
    GROUP BY k
)
SELECT Neighborhood, spellings, total AS rows, variant_rows
FROM grouped
ORDER BY total DESC, Neighborhood ASC NULLS FIRST
