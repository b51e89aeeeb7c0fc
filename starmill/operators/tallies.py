"""Weighted rows: distinct rows with a ``weight`` column holding the number of source rows each represents.

The five features have low cardinality, so the weighted form is much smaller than the source table. Training and
evaluation accept both weighted and unweighted rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def row_weight(df: DataFrame) -> Column:
    """Return the ``weight`` column, or a literal 1 if ``df`` is unweighted."""
    return col("weight") if "weight" in df.columns else lit(1)


def aggregate_weights(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Group by ``columns`` and sum the row weights into ``weight``."""
    return df.groupBy(*columns).agg(F.sum(row_weight(df)).alias("weight"))
