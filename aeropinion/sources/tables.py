"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeropinion import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    Parquet column pruning and filter pushdown still apply: callers select
    the columns they need and Catalyst pushes that into the scan.
    """
    schema = schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a lookup table to the driver only after proving it is small.

    Lookup tables (stop words, lexicon, watch list, category names) become
    literals inside expressions.  The bound keeps a mistakenly large input
    from being pulled through the driver; callers fall back to a join.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"{what} has more than {max_rows} rows")
    return rows


class LookupTooLarge(ValueError):
    """A lookup table exceeded the size allowed for inlining into expressions."""
