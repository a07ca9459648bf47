"""Generic DataFrame operators the scoring jobs are composed of."""

from demandscore.operators.keyed import (
    best_per_key,
    drop_copies,
    latest_per_key,
    packed_order,
    restrict_to_keys,
    split_rejects,
)
from demandscore.operators.ranking import priority_union, rank_bounded, top_k
from demandscore.operators.tables import exclude_keys, fill_defaults, fill_numeric, left_join_all, with_constant
from demandscore.operators.shares import (
    exact_sum,
    linear_combination,
    mean_of_shares,
    percent_of,
    round_to,
    share_of_total,
    total_of,
)

__all__ = [
    "best_per_key",
    "drop_copies",
    "exact_sum",
    "exclude_keys",
    "fill_defaults",
    "fill_numeric",
    "latest_per_key",
    "left_join_all",
    "linear_combination",
    "mean_of_shares",
    "packed_order",
    "percent_of",
    "priority_union",
    "rank_bounded",
    "restrict_to_keys",
    "round_to",
    "share_of_total",
    "split_rejects",
    "top_k",
    "total_of",
    "with_constant",
]
