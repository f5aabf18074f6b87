-- The ten cheapest rows, unpriced first, ties broken by the shown columns.
SELECT SalePrice, Neighborhood, BldgType, HouseStyle, OverallCond, YearBuilt,
       BedroomAbvGr, GarageArea, PoolArea
FROM house_sales
ORDER BY ALL ASC NULLS FIRST
LIMIT 10
