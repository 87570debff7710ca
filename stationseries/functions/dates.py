"""Day-month-two-digit-year text to calendar dates, with the file-position century rule.

The text must split on ``-`` into exactly three fields of ASCII digits (white space around
each field is allowed): day, month, year ``y``. The century is chosen as follows:

* ``y >= 100``: rejected;
* ``pivot <= y <= 99``: 1900 + y;
* ``y == 0``: 2000;
* ``1 <= y < pivot``: 1900 + y when the line lies in the first ``cutoff`` share of its
  file (``row_pos < cutoff * n_rows``), otherwise 2000 + y.

A calendar check follows; anything that does not form a valid Gregorian date gives null.
Everything is a native expression, so the parse runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PIVOT = 24
DEFAULT_CUTOFF = 0.8

# Characters treated as white space around a field (those Python's str.isspace accepts).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
DIGITS = "0123456789"


def _field(parts: Column, i: int) -> Column:
    text = F.btrim(F.get(parts, i), F.lit(WHITESPACE))
    digits_only = (F.length(text) > 0) & (F.translate(text, DIGITS, "") == "")
    return F.when(digits_only, text.try_cast("bigint"))


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or null if there is no such day."""
    ts = F.try_make_timestamp_ntz(year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
                                  F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return ts.cast("date")


def with_date_candidates(df: DataFrame, date_raw: str = "date_raw", pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """Parse ``date_raw`` once into two candidate dates: ``_date_early`` if the line falls in the
    early share of its file, ``_date_late`` otherwise (they differ only for years 1..pivot-1).

    Parsing does not depend on the file's length, so it runs before the per-file size is joined
    in; :func:`choose_century` then picks a candidate with one cheap comparison.
    """
    text = F.col(date_raw)
    parts = F.split(text, "-", -1)
    three = F.size(parts) == 3
    # Nearly all texts are digits with two hyphens; these need no trimming and no check of each field.
    plain = (F.substring_index(text, "-", 1), F.substring_index(F.substring_index(text, "-", 2), "-", -1), F.substring_index(text, "-", -1))
    df = df.withColumn("_plain", F.translate(text, DIGITS, "") == "--").withColumns({
        name: F.when(F.col("_plain"), plain[i].try_cast("bigint")).when(three, _field(parts, i)) for i, name in enumerate(("_dd", "_mm", "_yy"))})
    y = F.col("_yy")
    fixed = (F.when(y >= 100, F.lit(None).cast("bigint"))
             .when(y >= pivot, y + 1900)
             .when(y == 0, F.lit(2000).cast("bigint")))
    ambiguous = (y >= 1) & (y < pivot)
    early = F.when(ambiguous, y + 1900).otherwise(fixed)
    late = F.when(ambiguous, y + 2000).otherwise(fixed)
    return (df.withColumn("_date_early", date_or_null(early, F.col("_mm"), F.col("_dd")))
            .withColumn("_date_late", F.when(ambiguous, date_or_null(late, F.col("_mm"), F.col("_dd")))
                        .otherwise(F.col("_date_early")))
            .drop("_dd", "_mm", "_yy", "_plain"))


def choose_century(df: DataFrame, row_pos: str = "row_pos", n_rows: str = "n_rows", out: str = "date",
                   cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Pick the early-century date for lines before ``cutoff * n_rows``, else the late one."""
    early = F.col(row_pos).cast("double") < F.lit(float(cutoff)) * F.col(n_rows).cast("double")
    return (df.withColumn(out, F.when(early, F.col("_date_early")).otherwise(F.col("_date_late")))
            .drop("_date_early", "_date_late"))


def with_century_date(df: DataFrame, date_raw: str = "date_raw", row_pos: str = "row_pos",
                      n_rows: str = "n_rows", out: str = "date", pivot: int = DEFAULT_PIVOT,
                      cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``out``, the century-rule DATE of ``date_raw`` (null when it is not a valid date)."""
    return choose_century(with_date_candidates(df, date_raw, pivot), row_pos, n_rows, out, cutoff)


def iso_date(date: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date, null with it."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM-dd")
