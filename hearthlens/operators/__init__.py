"""General table operations the reports are built from.

Each takes and returns a ``DataFrame`` and stays lazy: no actions, caching,
Python UDFs or session changes. Column names are arguments, so the operators
work on any table, not only house sales.
"""

from hearthlens.operators.aggregates import (
    conditional_share,
    frequency,
    grouped_mean,
)
from hearthlens.operators.imputation import (
    donor_ratio_table,
    impute_from_group_ratio,
)
from hearthlens.operators.latest import latest_per_key
from hearthlens.operators.ranking import top_k, top_k_per_group
from hearthlens.operators.running import running_total

__all__ = [
    "conditional_share",
    "donor_ratio_table",
    "frequency",
    "grouped_mean",
    "impute_from_group_ratio",
    "latest_per_key",
    "running_total",
    "top_k",
    "top_k_per_group",
]
