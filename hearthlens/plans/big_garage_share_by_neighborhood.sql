-- Per neighborhood, houses rated above 8, those with a garage above 1000, and the fraction.
SELECT Neighborhood, COUNT(*) AS rated,
       COUNT(*) FILTER (WHERE GarageArea > 1000) AS big_garage,
       COUNT(*) FILTER (WHERE GarageArea > 1000) / COUNT(*) AS share
FROM house_sales
WHERE OverallCond > 8
GROUP BY 1
