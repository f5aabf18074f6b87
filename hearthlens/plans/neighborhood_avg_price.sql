-- Mean price per neighborhood as whole-dollar text, ordered by the numeric mean.
SELECT Neighborhood, format('{:,.0f}', AVG(SalePrice)) AS AvgSalePrice
FROM house_sales
GROUP BY Neighborhood
ORDER BY AVG(SalePrice) DESC NULLS LAST, 1 ASC NULLS FIRST
