"""Numeric expressions: measure parsing, exact means and order statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailrace.functions.parsing import NUMBER_MARK
from tailrace.series import MEASURE_TYPE

# The JSON number grammar, without and with an exponent.
_PLAIN_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?\z"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_ROUND_TO_ZERO_THRESHOLD = 1e-5


def parse_measure(text: Column) -> Column:
    """Parse a JSON number as a measure, rounding half away from zero; null on overflow."""
    number = F.replace(text, F.lit(NUMBER_MARK))
    # Short-circuit tiny values: rescaling a decimal such as 1e-999999999 would take minutes.
    rounds_to_zero = F.abs(number.try_cast("double")) < _ROUND_TO_ZERO_THRESHOLD
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(MEASURE_TYPE)).when(
        number.rlike(_JSON_NUMBER_PATTERN),
        F.when(rounds_to_zero, "0").otherwise(number).try_cast(MEASURE_TYPE),
    )


def mean_from_total(total: Column, count: Column) -> Column:
    """Compute the mean from an exact sum and a count; null if the count is zero."""
    return F.try_divide(total.cast("double"), count)


def exact_mean(value: Column | str) -> Column:
    """Compute a mean of decimals that is bitwise identical regardless of partitioning.

    ``avg`` rounds decimals to eight places, and for doubles it depends on summation order.
    """
    return mean_from_total(F.sum(value), F.count(value))


def collect_sorted(value: Column) -> Column:
    """Collect a group's non-null values into an array sorted in ascending order.

    Use only for groups of bounded size, such as a single dam's history with one row per day.
    """
    return F.sort_array(F.collect_list(value))


def rank_in_sorted(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that do not exceed ``value``, by binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return count + F.when(
            F.get(sorted_values, count + stride - 1) <= value, stride
        ).otherwise(0)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(31))]), F.lit(0), advance
    )


def quantile_of_sorted(sorted_values: Column, quantile: float) -> Column:
    """Compute an exact quantile of an ascending array by linear interpolation; null if empty."""
    position = (F.array_size(sorted_values) - 1) * quantile
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
