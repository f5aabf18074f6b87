"""hearthlens: Spark analytics over house-sale feeds.

Layers, bottom up:

* :mod:`hearthlens.functions` - column expressions (parsing, safe arithmetic, CSV fields).
* :mod:`hearthlens.operators` - general table operations (counts, means, top-k, imputation).
* :mod:`hearthlens.plans` - the reports, analyses, household queries and report suites.
* :mod:`hearthlens.sources` - CSV and Parquet input, delimited output, keyed tables.
* :mod:`hearthlens.streaming` - the same results kept current over streaming input.
* :mod:`hearthlens.jobs` - ready-to-run jobs over a folder of stored tables.
"""

from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, Household, ReportParams, SalesColumns

__all__ = ["DEFAULT_COLUMNS", "DEFAULT_PARAMS", "Household", "ReportParams", "SalesColumns"]
