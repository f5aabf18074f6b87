-- Mean of per-row price / lot area per neighborhood and year, as whole-dollar text.
SELECT Neighborhood, YrSold,
       format('{:,.0f}', AVG(SalePrice / NULLIF(LotArea, 0))) AS AvgPricePerSquareFeet
FROM house_sales
GROUP BY 1, 2
ORDER BY 1 ASC NULLS FIRST, 2 DESC NULLS LAST
