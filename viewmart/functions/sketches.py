"""HyperLogLog sketches: mergeable, bounded-size summaries for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
LOG2_REGISTERS = 14


def build_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values of a group into a sketch."""
    return hll_sketch_agg(value, LOG2_REGISTERS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    An unmerged sketch's estimate depends on its update history. A self-union forces an estimate
    from the registers alone, so the result is stable across reruns and duplicate rows.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
