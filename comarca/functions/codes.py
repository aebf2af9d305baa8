"""Column functions for geographic and activity codes and for raw text cells.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values are never shortened.

    Spark's ``lpad`` truncates, so values already long enough pass unchanged.
    """
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def code_prefix(c, n: int) -> Column:
    """The parent code: the first ``n`` characters."""
    return F.substring(_col(c), 1, n)


def code_suffix(c, n: int) -> Column:
    """The last ``n`` characters, e.g. the code at the end of a block marker."""
    return F.right(_col(c), F.lit(n))


def recode(c, mapping: dict) -> Column:
    """Replace whole values in one pass; other values, and NULL, pass unchanged.

    A single lookup, so a target that is also a source is not moved twice.
    """
    c = _col(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def strip_text(c) -> Column:
    """Strip surrounding Unicode white space, including tabs and no-break spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def starts_with(c, prefix: str) -> Column:
    """Case-sensitive prefix test with NULL treated as false."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def is_whole_number(c) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return F.coalesce(_col(c).rlike(_WHOLE_NUMBER), F.lit(False))


def flag_set(c) -> Column:
    """A register flag counts as set when its stripped text is exactly ``1``."""
    return F.coalesce(strip_text(c) == F.lit("1"), F.lit(False))
