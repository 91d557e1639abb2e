import math

import pytest

from larder.operators.profile import approx_quantiles
from tests.support import get_physical_plan, collect_tuples


def test_merges_sketches_across_partitions_without_coalescing(spark):
    quantiles = approx_quantiles(
        spark.range(200_000, numPartitions=40), ["id"], [1, 50, 99]
    )
    assert "Coalesce" not in get_physical_plan(quantiles)
    assert collect_tuples(quantiles) == [
        ("id", p, 200_000, pytest.approx(2_000 * p, abs=1_000)) for p in (1, 50, 99)
    ]


def test_ignores_null_and_nan_but_keeps_infinity(spark):
    df = spark.range(10).selectExpr(
        "double(NULL) AS a", "double('NaN') AS b", "double('Infinity') AS c"
    )
    actual = collect_tuples(approx_quantiles(df, ["a", "b", "c"], [50]))
    assert actual == [("a", 50, 0, None), ("b", 50, 0, None), ("c", 50, 10, math.inf)]
    assert collect_tuples(approx_quantiles(df.limit(0), ["c"], [50])) == [
        ("c", 50, 0, None)
    ]
