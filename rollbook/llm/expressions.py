"""Column expression helpers for operators that process array columns using only built-in functions."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark's subexpression elimination skips lambda bodies."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, or null if none is."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of n non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), stride), acc), 1, F.size(acc)
        )
        return F.zip_with(acc, shifted, lambda left, right: combine(left, right))

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<int>"), scan)
