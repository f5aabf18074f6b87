"""Small hand-built sales tables with hand-worked expected results."""

from __future__ import annotations

SALES_SCHEMA = (
    "Id long, Neighborhood string, SalePrice int, BldgType string, HouseStyle string, "
    "OverallCond int, YearBuilt int, BedroomAbvGr int, GarageArea int, PoolArea int, "
    "LotFrontage string, LotConfig string, LotArea int, LotShape string, YrSold int, GarageCars int"
)

# Ten made-up houses covering boundaries, NULLs, ties and rounding.
EDGE_ROWS = [
    (1, "Alder", 187000, "1Fam", "2Story", 9, 1990, 4, 1001, 0, "50", "Inside", 10000, "Reg", 2008, 2),
    (2, "Alder", 187001, "1Fam", "2Story", 9, 1991, 4, 1000, 0, "50", "Inside", 5000, "Reg", 2008, 2),
    (3, "Birch", 90000, "Duplex", "1Story", 8, 1950, 4, 1200, 0, "NA", "Inside", 9000, "Reg", 2008, 3),
    (4, "Birch", 100000, "Duplex", "1Story", 10, 1955, 5, None, 0, "0", "Inside", 8000, "Reg", 2009, 2),
    (5, "Birch", None, "1Fam", "1Story", 5, 1960, 4, 400, 0, None, "Inside", 7000, "Reg", 2009, 2),
    (6, "Cedar", 1200000, "1Fam", "2Story", 9, 2005, 5, 900, 500, "NA", "Corner", 20000, "IR1", 2010, 3),
    (7, "Cedar", 150000, "1Fam", "1Story", 9, 1971, 3, 500, 0, "0", "CulDSac", 0, "IR2", 2009, 2),
    (8, "Cedar", 150000, "1Fam", "1Story", 9, 1970, 4, 250, 0, "NA", "CulDSac", 5000, "IR2", 2010, 1),
    (9, None, 120000, "Twnhs", "2Story", 9, 1980, 4, 480, 0, "60", None, 6000, "Reg", 2007, 2),
    (10, "Dune", 1100000, "1Fam", "2Story", 9, 2006, 6, 800, 600, "NA", None, 11000, "Reg", 2007, 3),
]

# The four-row top-k case: schema and rows in input order.
TOPK_SCHEMA = "salePrice int, a string, b string, c int"
TOPK_ROWS = [(2000, "jkl", "mno", 2), (1000, "abc", "def", 1), (4000, "bcd", "efg", 4), (3000, "stu", "vwx", 3)]
