"""Folding free text into a comparison key.

Spark has no built-in Unicode normalisation, so this is a vectorised pandas
UDF.  Callers aggregate first and fold only the distinct texts, so the Python
step runs once per distinct value rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold_udf():
    # Built as a closure so the function travels to Python workers by value.
    def fold(s):
        folded = (s.str.normalize("NFKC")
                   .str.strip()
                   .str.replace(r"\s+", " ", regex=True)
                   .str.casefold())
        return folded.where(folded.str.len() > 0, None)

    return F.pandas_udf(fold, T.StringType())


fold_text = _fold_udf()
fold_text.__doc__ = """NFKC-normalises, trims, collapses inner white space and case-folds.

An empty result and NULL give NULL.
"""
