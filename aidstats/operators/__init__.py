"""DataFrame operators for keyed monthly and quarterly series."""

from aidstats.operators.aggregates import (
    strict_max,
    strict_mean,
    strict_sum,
)
from aidstats.operators.columns import columns_with_prefix, select_by_prefix, select_positional
from aidstats.operators.joins import join_null_safe, mark_membership
from aidstats.operators.ranking import percent_of_total, rank_within, top_k
from aidstats.operators.reshape import pivot_labels, unpivot_measures
from aidstats.operators.series import (
    growth_measures,
    impute_neighbours,
    period_changes,
    running_total,
    series_window,
)

__all__ = [
    "strict_max", "strict_mean", "strict_sum",
    "columns_with_prefix", "select_by_prefix", "select_positional", "join_null_safe", "mark_membership", "percent_of_total", "rank_within",
    "top_k", "pivot_labels", "unpivot_measures", "growth_measures",
    "impute_neighbours", "period_changes", "running_total", "series_window",
]
