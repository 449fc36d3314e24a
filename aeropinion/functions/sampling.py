"""Repeatable hash sampling.

A row is kept when ``h / 2**32 < fraction``, with ``h`` the first eight hex
digits of the MD5 of ``'<seed>:<id>'``.  Unlike ``DataFrame.sample`` and
``randomSplit``, the decision depends only on the id, so it is the same
whatever the partitioning, on a retry, or on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeropinion.functions.text import col_


def md5_unit(id_col, seed: int) -> Column:
    """A value in [0, 1) derived from the MD5 of ``'<seed>:<id>'``."""
    key = F.concat(F.lit(f"{seed}:"), col_(id_col).cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(4294967296.0)


def md5_keep(id_col, fraction: float, seed: int) -> Column:
    return md5_unit(id_col, seed) < F.lit(float(fraction))
