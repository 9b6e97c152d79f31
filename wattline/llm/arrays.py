"""Column helpers for work within one row: values computed once, and running results of an array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRETCH = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(numbers: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The results of ``step`` (last result, next number) after each element, from 0 on.

    Arrays cannot be extended in place, so results are collected in stretches.  Time
    then grows with the array's length and not with its square.
    """
    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _STRETCH).cast("int")),
                            lambda k: F.slice(numbers, k * _STRETCH + 1, _STRETCH))

    def stretch(done: Column, part: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        results = F.aggregate(part, F.array(last), lambda found, x: F.concat(found, F.array(step(F.element_at(found, -1), x))))
        return F.concat(done, F.array(F.slice(results, 2, _STRETCH)))
    zero = F.lit(0).cast("long")
    found = F.aggregate(stretches, F.array(F.array(zero)), stretch)
    return F.when(F.size(numbers) > 0, F.slice(F.flatten(found), F.lit(2), F.size(numbers))).otherwise(F.array().cast("array<long>"))
