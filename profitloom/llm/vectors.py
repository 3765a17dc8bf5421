"""Which embeddings take part in comparisons, and their packed form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding") -> Column:
    """True for a vector that is not null, not all zero, and has only finite components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)


def as_doubles(df: DataFrame, vector: str = "embedding") -> Column:
    return F.transform(df[vector], lambda x: x.cast("double"))


def matrix(column):
    """Arrow list column of equally long vectors as a matrix."""
    import numpy as np

    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, float).reshape(len(column), -1)
