"""Reusable DataFrame operators. Each takes and returns DataFrames and is lazy."""

from goldleaf.operators.dedup import latest_per_key
from goldleaf.operators.history import (
    valid_version_join,
    with_neighbours,
)
from goldleaf.operators.enrich import enrich, has_match, without_match
from goldleaf.operators.grouping import distinct_folded, duplicate_keys, sort_report
from goldleaf.operators.ranks import count_below
from goldleaf.operators.topk import top_n_per_group
from goldleaf.operators.profile import approx_distinct_profile, null_profile

__all__ = [
    "approx_distinct_profile",
    "count_below",
    "distinct_folded",
    "duplicate_keys",
    "enrich",
    "has_match",
    "latest_per_key",
    "null_profile",
    "sort_report",
    "top_n_per_group",
    "valid_version_join",
    "with_neighbours",
    "without_match",
]
