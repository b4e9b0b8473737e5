"""Delimited text exports with a header line, for spreadsheet users.

Lines are rendered with column expressions: null is ``\\N``; text is wrapped
in double quotes (inner quotes doubled) when it is empty or holds the
separator, a quote, a line break or a leading or trailing space; other
values use Spark's text form (decimals keep their scale, dates are
YYYY-MM-DD, booleans true/false).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.sources.sinks import publish

NULL_TEXT = "\\N"


def _field_text(c: Column, is_text: bool, sep: str) -> Column:
    if not is_text:
        return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))
    special = (
        (c == "")
        | (c == NULL_TEXT)
        | F.contains(c, F.lit(sep))
        | F.contains(c, F.lit('"'))
        | F.contains(c, F.lit("\n"))
        | F.contains(c, F.lit("\r"))
        | F.startswith(c, F.lit(" "))
        | F.endswith(c, F.lit(" "))
    )
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(special, quoted).otherwise(c), F.lit(NULL_TEXT))


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``line`` per row, fields in column order."""
    parts = [
        _field_text(F.col(f.name), isinstance(f.dataType, StringType), sep)
        for f in df.schema.fields
    ]
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def header_line(df: DataFrame, sep: str = ",") -> str:
    return sep.join(df.columns)


def export_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """The export's text: the header line, then one line per row.

    The header is its own single-row partition placed first, so writing the
    result as text puts it in the first part file, ahead of every row; an
    empty input gives the header alone.
    """
    spark: SparkSession = df.sparkSession
    header = spark.createDataFrame([(header_line(df, sep),)], "line string").coalesce(1)
    return header.union(delimited_lines(df, sep))


def write_export(df: DataFrame, dest: str, sep: str = ",") -> str:
    """Write the export as a new version of ``dest``; returns its path."""
    return publish(export_lines(df, sep), dest, fmt="text")
