"""Reusable DataFrame operators."""

from shopsight.operators.aggregates import count_by, most_common, top_n, with_share
from shopsight.operators.latest import latest_per_key, previous_in_order
from shopsight.operators.quantiles import approx_quantiles

__all__ = ["count_by", "most_common", "top_n", "with_share", "latest_per_key",
           "previous_in_order", "approx_quantiles"]
