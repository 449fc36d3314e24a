"""Filtering on expensive computed columns without recomputing them.

Catalyst pushes a filter below the projection that defines the columns it
reads and substitutes their defining expressions into the predicate.  For a
cheap column that is ideal; for a column built from regular expressions and
array functions (brand tags, sentiment) it means computing it twice.  A
predicate evaluated as the output of a one-element ``explode`` stays above
the generator, so it reads the already computed column.  ``explode_outer``
is used because for a plain ``explode`` Catalyst infers a non-empty-array
filter and pushes that down, inlining the expression again.  For the same
reason brand arrays that are already known to be non-empty are expanded
with ``explode_outer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(df: DataFrame, predicate: Column) -> DataFrame:
    """``df.filter(predicate)`` evaluated after the columns it reads are computed."""
    guarded = df.select("*", F.explode_outer(F.array(predicate)).alias("_keep"))
    return guarded.filter(F.col("_keep")).drop("_keep")
