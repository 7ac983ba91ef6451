"""Column expressions for label entropy and information gain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_entropy(positives: Column, total: Column) -> Column:
    """Base-2 entropy of a two-class count: 0 when pure or empty.

    ``positives`` counts rows whose label is not 0, ``total`` all rows.
    """
    p = F.try_divide(positives.cast("double"), total.cast("double"))
    q = F.lit(1.0) - p
    plogp = F.when((p > 0) & (p < 1), -p * F.log2(p) - q * F.log2(q))
    return F.coalesce(plogp, F.lit(0.0))


def split_gain(n: Column, pos: Column, n_left: Column, pos_left: Column) -> Column:
    """Parent entropy minus the size-weighted entropies of the left and right children."""
    n_right = n - n_left
    pos_right = pos - pos_left
    nd = n.cast("double")
    return (binary_entropy(pos, n)
            - F.coalesce(F.try_divide(n_left.cast("double"), nd), F.lit(0.0))
            * binary_entropy(pos_left, n_left)
            - F.coalesce(F.try_divide(n_right.cast("double"), nd), F.lit(0.0))
            * binary_entropy(pos_right, n_right))
