-- Rows per neighborhood, largest first, ties by name with NULL first.
SELECT Neighborhood, COUNT(*) AS "count"
FROM house_sales
GROUP BY Neighborhood
ORDER BY 2 DESC, 1 ASC NULLS FIRST
