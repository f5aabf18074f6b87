-- The sales table projected to the 15 report columns, every row kept.
SELECT Neighborhood, SalePrice, BldgType, HouseStyle, OverallCond, YearBuilt, BedroomAbvGr,
       GarageArea, PoolArea, LotFrontage, LotConfig, LotArea, LotShape, YrSold, GarageCars
FROM house_sales
