"""Label clean-up for reports that must count spelling variants together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.common import ColumnOrName, as_column


def normalise_name(c: ColumnOrName) -> Column:
    """Street label with outer white space removed, inner runs made one space,
    upper-cased. An empty result is NULL, so callers can drop it with the NULLs.
    """
    # (?U) makes \s follow Unicode white space, not only ASCII.
    squeezed = F.regexp_replace(as_column(c), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(squeezed, r"^ | $", "")
    return F.nullif(F.upper(trimmed), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True for non-NULL text that is empty or only white space."""
    return as_column(c).rlike(r"(?U)^\s*$")


def fill_label(c: ColumnOrName, label: str) -> Column:
    """Replace a NULL label by a fixed one, e.g. an unknown borough."""
    return F.coalesce(as_column(c), F.lit(label))
