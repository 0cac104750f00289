"""Reuse an expensive subexpression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however many times `func` references it."""
    return transform(array(value), lambda computed: func(computed))[0]
