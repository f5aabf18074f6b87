-- Rows per place: spellings folded by Unicode NFC, surrounding spaces and lower case.
WITH spelled AS (
    SELECT Neighborhood, COUNT(*) AS n, lower(trim(nfc_normalize(Neighborhood), ' ')) AS place FROM house_sales GROUP BY 1
)
SELECT first(Neighborhood ORDER BY n DESC, Neighborhood) AS Neighborhood, CAST(SUM(n) AS BIGINT) AS count
FROM spelled
GROUP BY place
ORDER BY 2 DESC, 1 ASC NULLS FIRST
