-- Rows per neighborhood and year, and those with a usable price per lot area.
SELECT Neighborhood, YrSold, COUNT(*) AS "count",
       COUNT(*) FILTER (WHERE SalePrice IS NOT NULL AND LotArea IS NOT NULL AND LotArea <> 0)
           AS priced_with_area
FROM house_sales
GROUP BY 1, 2
