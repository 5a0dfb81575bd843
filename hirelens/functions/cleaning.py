"""Column expressions that clean and classify raw values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "Unknown"

# Contact formats.  Both patterns are anchored to the whole value and allow one
# final newline, as a `$` anchor does; `\z` refuses any other trailing text.
PHONE_PATTERN = r"^[0-9]{3}-[0-9]{4}\n?\z"
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"

# Degree-name prefixes per education level, tested in this order; anything
# else is "Other".  The test is case-sensitive and nothing is trimmed.
EDUCATION_LEVEL_PREFIXES: Sequence[tuple[str, tuple[str, ...]]] = (
    ("Bachelor", ("BSc",)),
    ("Master", ("MSc", "MBA")),
    ("Doctorate", ("PhD",)),
)
OTHER_LEVEL = "Other"

# Highest-first order of the levels, used to pick a candidate's highest level.
LEVEL_RANK = {"Doctorate": 4, "Master": 3, "Bachelor": 2, "Other": 1}


def is_blank(col: Column) -> Column:
    """True for NULL or exactly ''; white space is not blank."""
    return col.isNull() | (col == F.lit(""))


def fill_blank(col: Column | str, replacement: str = PLACEHOLDER) -> Column:
    """Replace NULL or '' with ``replacement``; every other value is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_blank(c), F.lit(replacement)).otherwise(c)


def fill_blank_columns(
    df: DataFrame, columns: Iterable[str], replacement: str = PLACEHOLDER
) -> DataFrame:
    """Fill NULL or '' in the listed string columns in one projection."""
    return df.withColumns({c: fill_blank(c, replacement) for c in columns})


def keep_if_matches(col: Column | str, pattern: str, replacement: str = PLACEHOLDER) -> Column:
    """Keep values matching ``pattern``; anything else, NULL included, becomes ``replacement``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(pattern), c).otherwise(F.lit(replacement))


def valid_phone(col: Column | str = "phone") -> Column:
    return keep_if_matches(col, PHONE_PATTERN)


def valid_email(col: Column | str = "email") -> Column:
    return keep_if_matches(col, EMAIL_PATTERN)


def education_level(degree: Column | str = "degree") -> Column:
    """Classify a degree name by its prefix as Bachelor, Master, Doctorate or Other."""
    d = F.col(degree) if isinstance(degree, str) else degree
    expr = None
    for level, prefixes in EDUCATION_LEVEL_PREFIXES:
        cond = None
        for p in prefixes:
            test = d.startswith(p)
            cond = test if cond is None else (cond | test)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return F.coalesce(expr.otherwise(F.lit(OTHER_LEVEL)), F.lit(OTHER_LEVEL))


def level_rank(level: Column) -> Column:
    """Numeric rank of an education level, higher is more advanced."""
    expr = None
    for name, rank in LEVEL_RANK.items():
        expr = F.when(level == name, rank) if expr is None else expr.when(level == name, rank)
    return expr


def rank_level(rank: Column) -> Column:
    """Inverse of :func:`level_rank`."""
    expr = None
    for name, r in LEVEL_RANK.items():
        expr = F.when(rank == r, F.lit(name)) if expr is None else expr.when(rank == r, F.lit(name))
    return expr


def year_value(col: Column | str) -> Column:
    """A year column as an integer: the calendar year of a date, or the integer itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def email_key(col: Column | str = "email") -> Column:
    """Email compared without case or surrounding white space; blank keys become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    k = F.lower(strip_space(c))
    return F.when(k != "", k)


def phone_key(col: Column | str = "phone") -> Column:
    """Phone compared without surrounding white space; blank keys become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    k = strip_space(c)
    return F.when(k != "", k)
