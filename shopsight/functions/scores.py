"""Scores, flags and canonical survey labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answer options of the survey form, per question, in the form's spelling.
PURCHASE_FREQUENCY_LABELS = ("Daily", "Weekly", "Fortnightly", "Monthly", "Rarely")
BROWSING_FREQUENCY_LABELS = ("Several times a day", "Daily", "Weekly", "Monthly", "Rarely")
CART_COMPLETION_LABELS = ("Always", "Often", "Sometimes", "Rarely", "Never")
ABANDONMENT_REASON_LABELS = ("Delivery fee too high", "Cheaper on another site", "Changed my mind",
                             "Checkout took too long", "Payment was declined", "Saving it for later",
                             "Other")
# The three-level answer used by the recommendation questions, scored 0, 1, 2.
ORDINAL_LEVELS = ("No", "Sometimes", "Yes")


def ordinal_score(c: Column | str, levels: tuple[str, ...] = ORDINAL_LEVELS) -> Column:
    """Exact-match score: the position of the answer in ``levels``.

    Any other text (other case, outer spaces, off-list answers) and NULL give
    NULL.  The chain has no ``otherwise``, so nothing is guessed.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, level in enumerate(levels):
        expr = (F.when(c == level, F.lit(i)) if expr is None
                else expr.when(c == level, F.lit(i)))
    return expr.cast("int")


def delivery_status(days: Column | str, limit: int = 5) -> Column:
    """``Delayed`` when the delivery took more than ``limit`` days, else ``On-Time``."""
    days = F.col(days) if isinstance(days, str) else days
    return F.when(days > limit, F.lit("Delayed")).otherwise(F.lit("On-Time"))


def reorder_flag(stock: Column | str, level: Column | str) -> Column:
    """``Yes`` when stock is strictly below its reorder level, else ``No``."""
    stock = F.col(stock) if isinstance(stock, str) else stock
    level = F.col(level) if isinstance(level, str) else level
    return F.when(stock < level, F.lit("Yes")).otherwise(F.lit("No"))


def squeeze_spaces(c: Column | str) -> Column:
    """Strips outer white space and collapses inner white-space runs to one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def canonical_label(c: Column | str, labels: tuple[str, ...]) -> Column:
    """Maps a free-typed answer onto the form's spelling, or NULL.

    The answer is squeezed (outer white space removed, inner runs collapsed)
    and compared with the labels ignoring case.
    """
    key = F.lower(squeeze_spaces(c))
    expr = None
    for label in labels:
        cond = key == label.lower()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
