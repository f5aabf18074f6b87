-- The ten dearest rows, unpriced last, ties broken by the shown columns.
SELECT SalePrice, Neighborhood, BldgType, HouseStyle, OverallCond, YearBuilt,
       BedroomAbvGr, GarageArea, PoolArea
FROM house_sales
ORDER BY SalePrice DESC NULLS LAST, Neighborhood NULLS FIRST, BldgType NULLS FIRST,
         HouseStyle NULLS FIRST, OverallCond NULLS FIRST, YearBuilt NULLS FIRST,
         BedroomAbvGr NULLS FIRST, GarageArea NULLS FIRST, PoolArea NULLS FIRST
LIMIT 10
