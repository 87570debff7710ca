"""Raw CSV deliveries stored line by line: header checks and typed parsing.

Columns are bound by header name, in any order; extra columns are ignored. A measure field that
is one of the missing-value tokens, or is not a finite decimal number, becomes null. The header
of each file is a one-row-per-file table joined back to the data lines, so no file has to be
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.sources.tables import MEASURES

REQUIRED = ("DATE", "T", "Tmax", "Tmin", "RH", "Precipitation")
# Missing-value tokens that read as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A")
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_field(c: Column) -> Column:
    """White space at both ends and one pair of surrounding double quotes removed."""
    s = _strip(c)
    unquoted = F.when(s.startswith('"') & s.endswith('"') & (F.length(s) >= 2),
                      F.substring(s, 2, F.greatest(F.length(s) - 2, F.lit(0)).cast("int"))).otherwise(s)
    return _strip(unquoted)


def parse_measure(text: Column) -> Column:
    """A finite decimal number as a double; null for missing-value tokens and anything else."""
    ok = ~text.isin(*NULL_TOKENS) & text.rlike(_DECIMAL)
    value = F.when(ok, text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def _is_data_line(line: Column) -> Column:
    return F.regexp_replace(line, r"[\r\n]+$", "") != ""


def headers(lines: DataFrame) -> DataFrame:
    """One row per file of ``lines``: its header names (trimmed) or null when it has no header."""
    files = lines.select("file_id").distinct()
    head = (lines.filter(F.col("line_no") == 0)
            .groupBy("file_id").agg(F.first("line").alias("_header"))
            .select("file_id", F.transform(F.split("_header", ",", -1), _strip).alias("names")))
    return files.join(head, "file_id", "left")


def header_validation(lines: DataFrame) -> DataFrame:
    """Per file: required columns missing from the header, extra columns, data lines, validity."""
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    required = F.array(*[F.lit(n) for n in REQUIRED])
    missing = F.array_join(F.filter(required, lambda r: ~F.array_contains(names, r)), ",")
    n_extra = F.size(F.filter(names, lambda n: ~n.isin(*REQUIRED))).cast("int")
    data = (lines.filter((F.col("line_no") >= 1) & _is_data_line(F.col("line")))
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_data_lines")))
    return (headers(lines).join(data, "file_id", "left")
            .select("file_id", missing.alias("missing"), n_extra.alias("n_extra"),
                    F.coalesce("n_data_lines", F.lit(0)).cast("bigint").alias("n_data_lines"))
            .withColumn("valid", F.col("missing") == ""))


def parse_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed daily lines of every delivery whose header names all six required columns."""
    head = headers(lines).filter(F.forall(F.array(*[F.lit(n) for n in REQUIRED]),
                                          lambda r: F.array_contains(F.col("names"), r)))
    positions = head.select("file_id", *[F.array_position("names", n).cast("int").alias(f"_i_{n}") for n in REQUIRED])
    data = lines.filter((F.col("line_no") >= 1) & _is_data_line(F.col("line")))
    fields = F.split(F.col("line"), ",", -1)

    def field(name: str) -> Column:
        return clean_field(F.try_element_at(fields, F.col(f"_i_{name}")))

    stations = files.select("file_id", "station_id")
    return (data.join(positions, "file_id")
            .join(stations, "file_id", "left")
            .select("station_id", "file_id", (F.col("line_no") - 1).alias("row_pos"),
                    field("DATE").alias("date_raw"),
                    *[parse_measure(field(m)).alias(m) for m in MEASURES]))
