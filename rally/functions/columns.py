"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.  Parsers are lenient: text that does
not have the expected shape becomes null instead of failing the job, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional fraction: the only text read as a number.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A date written as four-digit year, two-digit month and two-digit day, separated by dots.
DOTTED_DATE_TEXT = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"
# A round counts as a group stage when it contains one of these, ignoring case.
GROUP_STAGE_PATTERN = "(?i)(round robin|rr|group)"
# Characters removed from price text before it is read as a number.
MONEY_NOISE = "[$,]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: str | Column) -> Column:
    """Trim blanks and read the rest as a double when it is plain decimal text, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def int_or_null(c: str | Column) -> Column:
    """Like :func:`decimal_or_null`, keeping the integer part (truncated toward zero)."""
    return decimal_or_null(c).try_cast("int")


def parse_money(c: str | Column) -> Column:
    """Price text to a double: every ``$`` and ``,`` removed, then :func:`decimal_or_null`.

    ``'$1,200'`` gives 1200.0; ``'n/a'``, ``''`` and ``'€606'`` give null.
    """
    return decimal_or_null(F.regexp_replace(_col(c), MONEY_NOISE, ""))


def dotted_date(c: str | Column) -> Column:
    """Parse ``yyyy.MM.dd`` text into a date; any other shape or an impossible date is null."""
    s = _col(c)
    return F.when(s.rlike(DOTTED_DATE_TEXT), F.try_to_date(s, "yyyy.MM.dd"))


def concat_strict(parts: Iterable[str | Column], sep: str = " ") -> Column:
    """Join parts with a separator; null when any part is null (unlike ``concat_ws``)."""
    cols = [_col(p) for p in parts]
    out: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit(sep))
        out.append(c)
    return F.concat(*out)


def clip_upper(c: str | Column, cap) -> Column:
    """Cap a value from above; null stays null (``least`` would turn null into the cap)."""
    x = _col(c)
    return F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)


def contains_any(c: str | Column, needles: Iterable[str]) -> Column:
    """True when the text contains any of the needles (case-sensitive); null text is false."""
    x = _col(c)
    cond = F.lit(False)
    for n in needles:
        cond = cond | x.contains(n)
    return F.coalesce(cond, F.lit(False))


def is_group_stage_round(c: str | Column) -> Column:
    """True for rounds that look like a group stage; a null round is not one."""
    return F.coalesce(_col(c).rlike(GROUP_STAGE_PATTERN), F.lit(False))


def md5_bucket(c: str | Column, modulus: int) -> Column:
    """Stable bucket of a key: the first 32 bits of the MD5 of its decimal text, modulo ``modulus``.

    The bucket depends only on the key, never on row order or partitioning.
    """
    head = F.substring(F.md5(_col(c).cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(modulus)).cast("int")
