"""Array expressions that Spark does not provide, composed from its built-in functions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative operation.

    Appending to an array copies it, so a sequential scan would be quadratic. This uses the
    Hillis-Steele algorithm, combining each element with the one 1, 2, 4, ... positions before it.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(items: Column) -> Column:
        last_step = F.length(F.bin(F.greatest(F.size(items) - 1, F.lit(0)))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty array literal, sent to Spark as one string instead of per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
