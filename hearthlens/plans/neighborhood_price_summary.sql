-- Rows, priced rows, mean, least and greatest price per neighborhood.
SELECT Neighborhood, COUNT(*) AS sales, COUNT(SalePrice) AS priced, AVG(SalePrice) AS avg_price,
       MIN(SalePrice) AS min_price, MAX(SalePrice) AS max_price
FROM house_sales
GROUP BY 1
