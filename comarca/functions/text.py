"""Display labels and safe arithmetic for reports and chart datasets."""

from __future__ import annotations

import textwrap

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .codes import _col


def title_case(c) -> Column:
    """Upper-case each letter that follows a non-letter and lower-case the rest.

    ``AGUA/GAS (ENSEÑANZA)`` gives ``Agua/Gas (Enseñanza)``, where Spark's
    ``initcap`` would only look at spaces.  The text is cut after every
    non-letter, each piece gets an initial capital, and the pieces are joined.
    """
    pieces = F.split(_col(c), r"(?<=\P{L})")
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def wrap_text(c, width: int = 40) -> Column:
    """Wrap a label at word boundaries into lines of at most ``width`` characters.

    Uses the standard library's wrapping rules (hyphens and over-long words),
    which no Spark expression reproduces.  Apply it after aggregation, to the
    few label rows, never to fact rows.
    """

    @F.pandas_udf(T.StringType())
    def _wrap(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else textwrap.fill(v, width=width))

    return _wrap(_col(c))


def format_millions(c) -> Column:
    """``3000000`` gives ``3.0 M``: one decimal of millions and the suffix."""
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(
        F.format_string("%.1f M", _col(c).cast("double") / F.lit(1_000_000.0)))


def format_percent(c) -> Column:
    """``0.4321`` gives ``43.21%``."""
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(
        F.format_string("%.2f%%", _col(c).cast("double") * F.lit(100.0)))


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def rate_per(num, den, scale: float = 1000.0) -> Column:
    """``num / den * scale`` as a double, NULL on a missing side or a zero base."""
    return ratio(num, den) * F.lit(float(scale))
