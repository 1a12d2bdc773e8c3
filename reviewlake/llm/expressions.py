"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark may otherwise inline the expression into a lambda and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def or_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def text_key(text: Column) -> Column:
    """Return ``text_key``, a content hash that distinguishes different texts with the same id."""
    return F.xxhash64(text.cast("binary")).alias("text_key")


def outside_spans(value: Column, spans: Column) -> Column:
    """Return the parts of a string or binary before, between and after sorted, disjoint spans."""

    def extract_gaps(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(content)))
        return F.zip_with(
            starts, ends, lambda start, end: F.substr(content, start + 1, end - start)
        )

    return let(value, extract_gaps)
