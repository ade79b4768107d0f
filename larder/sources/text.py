"""Delimited text: brewery lines as CSV fields, as a typed fixed-width table, and as an external table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The brewery files' columns: name and type as the external table declares them.
BREWERY_COLUMNS = [("NUM", "INT"), ("NAME", "CHAR(100)"), ("CITY", "CHAR(100)"), ("STATE", "CHAR(100)"),
                   ("ID", "INT")]
CHAR_WIDTH = 100


def headerless_fields(text: str | Column, n_fields: int = 5) -> Column:
    """CSV fields of a line as strings ``_c0`` ... (quotes honoured, blanks kept, empty as NULL)."""
    schema = ", ".join(f"_c{i} STRING" for i in range(n_fields))
    c = F.col(text) if isinstance(text, str) else text
    return F.from_csv(c, schema, {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                                  "escape": '"', "mode": "PERMISSIVE"})


def csv_scan_headerless_frame(lines: DataFrame) -> DataFrame:
    """Each line parsed as one CSV record without a header: ``_c0`` to ``_c4``."""
    return lines.select(headerless_fields("text").alias("r")).select("r.*")


def _char(c: Column, width: int = CHAR_WIDTH) -> Column:
    """Fixed-width text: cut to ``width`` characters and padded with spaces."""
    return F.rpad(F.substring(c, 1, width), width, " ")


def _int(c: Column) -> Column:
    """Trimmed text as an integer; NULL unless it is an optional sign and digits that fit 32 bits."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def brewery_typed(lines: DataFrame, text: str = "text") -> DataFrame:
    """Brewery lines split at every comma (quotes mean nothing) into the typed columns.

    Fields bind by position; extra fields are ignored and missing ones NULL.
    INT fields are trimmed and cast (NULL when that fails); CHAR fields keep
    leading blanks and are cut and padded to exactly 100 characters.
    """
    parts = F.split(F.col(text), ",", -1)
    cols = []
    for i, (name, kind) in enumerate(BREWERY_COLUMNS):
        field = F.get(parts, i)
        cols.append((_int(field) if kind == "INT" else _char(field)).alias(name))
    return lines.select(*cols)


def create_external_text_table(spark: SparkSession, database: str, table: str, location: str) -> DataFrame:
    """Query brewery text files in place as a typed table.

    Creates, if absent, the database, an external text table
    ``<table>_lines`` over ``location`` (one row per line) and the typed view
    ``<table>`` over it.  Dropping the tables leaves the files, because a
    table created with a location does not own it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table}_lines (value STRING) USING text "
              f"LOCATION '{location}'")
    fields = []
    for i, (name, kind) in enumerate(BREWERY_COLUMNS):
        raw = f"get(split(value, ',', -1), {i})"
        if kind == "INT":
            trimmed = f"regexp_replace({raw}, '^\\\\s+|\\\\s+$', '')"
            fields.append(f"CASE WHEN {trimmed} RLIKE '^[+-]?\\\\d+$' THEN try_cast({trimmed} AS INT) END AS {name}")
        else:
            fields.append(f"rpad(substring({raw}, 1, {CHAR_WIDTH}), {CHAR_WIDTH}, ' ') AS {name}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{table} AS SELECT {', '.join(fields)} "
              f"FROM {database}.{table}_lines")
    return spark.table(f"{database}.{table}")
