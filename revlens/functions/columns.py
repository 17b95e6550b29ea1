"""Column expressions shared by the jobs.  Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim white space": ASCII white space plus the common
# Unicode space separators.
WHITESPACE_CLASS = r"[\s\p{Z}\x{FEFF}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (not only the ASCII space)."""
    return F.regexp_replace(col_of(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_state(c) -> Column:
    """State code trimmed and upper-cased; empty becomes null."""
    s = F.upper(trim_ws(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def char_length(c) -> Column:
    """Number of Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(col_of(c)).cast("long")


def clamp_rating(c, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Limit a prediction to the rating scale; null and NaN stay null."""
    x = F.nanvl(col_of(c).cast("double"), F.lit(None).cast("double"))
    return F.when(x > hi, F.lit(hi)).when(x < lo, F.lit(lo)).otherwise(x)


def is_header_request(user_col="user_id", business_col="business_id") -> Column:
    """A stray CSV header line that ended up as a data row."""
    return (col_of(user_col) == "user_id") & (col_of(business_col) == "business_id")


def itemset_text(c) -> Column:
    """Render a sorted item array as ``('a', 'b')`` (``('a')`` for one item)."""
    quoted = F.transform(col_of(c), lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("("), F.array_join(quoted, ", "), F.lit(")"))
