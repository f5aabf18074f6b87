-- Rows suiting a family of 5 with 2 cars and 170000 plus 10 percent, per neighborhood.
SELECT Neighborhood, COUNT(*) AS "count"
FROM house_sales
WHERE BedroomAbvGr >= 4 AND GarageCars >= 2 AND SalePrice <= 187000
GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS FIRST
