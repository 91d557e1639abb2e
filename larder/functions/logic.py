"""Helpers for combining any number of boolean conditions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Empty input gives true."""
    return _tree_reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Empty input gives false."""
    return _tree_reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the ``conditions`` that are true. The conditions must be non-null."""
    return _tree_reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def _tree_reduce(
    combine: Callable[[Column, Column], Column],
    values: Iterable[Column],
    identity: Column,
) -> Column:
    """Reduce ``values`` as a balanced tree, since chaining a few hundred columns overflows Spark's stack."""
    level = [identity, *values]
    while len(level) > 1:
        level = [reduce(combine, pair) for pair in batched(level, 2)]
    return level[0]
