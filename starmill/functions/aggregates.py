"""Aggregate expressions. Both exact and approximate distinct counts treat null as one distinct value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    try_divide,
    xxhash64,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
SKETCH_PRECISION = 14


def count_distinct_with_null(col_name: str) -> Column:
    return count_distinct(col_name) + (count(col_name) < count("*")).cast("bigint")


def build_hll_sketch(col_name: str) -> Column:
    """Build a mergeable HLL sketch of a column. Values are hashed first because sketches ignore null and ''."""
    return hll_sketch_agg(xxhash64(col_name), SKETCH_PRECISION)


def estimate_distinct(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of row order, duplicates and partitioning.

    An unmerged sketch's estimate depends on its update history. Merging the sketch with itself leaves
    only the registers, which are fully determined by the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
