-- Fraction of houses rated above 8 whose garage exceeds 1000 square feet, as text.
SELECT format('{:,.2f}', COUNT(*) FILTER (WHERE GarageArea > 1000) / NULLIF(COUNT(*), 0))
       AS GoodPercentageBigGarage
FROM house_sales
WHERE OverallCond > 8
