"""Quote and sanitize column names. Dump headers contain dots and hyphens, which Spark parses as syntax if unquoted."""

from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return a column reference that treats ``name`` literally."""
    return F.expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return a quoted column reference for each of ``names``."""
    return [quoted_col(name) for name in names]


def sanitize_column_names(
    names: Iterable[str], existing: Iterable[str] = (), reserved: Iterable[str] = ()
) -> list[str]:
    """Make ``names`` safe to use alongside ``existing`` columns under Spark's case-insensitive resolution.

    A name that is empty, is ``reserved``, or differs from another only in case gets its checksum as a suffix.
    """
    canonical_names = {name.lower(): name for name in existing} | dict.fromkeys(
        ["", *map(str.lower, reserved)]
    )
    return [
        (
            name
            if canonical_names.setdefault(name.lower(), name) == name
            else f"{name}_{crc32(name.encode()):08x}"
        )
        for name in names
    ]


@lru_cache(maxsize=4_096)
def applied(function: Callable[..., Column], name: str, *arguments: Hashable) -> Column:
    """Apply ``function`` to the column ``name``. Cached because building an expression takes dozens of JVM calls."""
    return function(quoted_col(name), *arguments)
