"""The nutrient profile report as CSV, and reading it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas

# CSV dialect of the report: quotes inside quoted fields are doubled and
# blanks around values are kept, so names such as ' Lycopene' or
# 'Nuts, "raw"' survive a round trip.  Empty text is written as an empty
# field (which also leaves the index column's header empty) and reads back
# as NULL.
REPORT_CSV_OPTIONS = {
    "emptyValue": "",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

REPORT_READ_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("branded_food_category", T.StringType()),
    T.StructField("sample_size", T.LongType()),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("unit_name", T.StringType()),
])


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip text of a double, written without an exponent.

    Spark prints doubles as Java does, switching to scientific notation
    below 1e-3 and from 1e7 up (``1.0E7``).  The mantissa digits and the
    exponent are taken apart and the decimal point is moved, all with
    built-in string functions, so the result still reads back as the same
    double.  NaN and infinities are left as Spark prints them.
    """
    s = x.cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", ""))
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    n = F.length(digits)
    whole = exp + 1
    large = (F.when(n <= whole, F.concat(digits, F.repeat(F.lit("0"), whole - n), F.lit(".0")))
             .otherwise(F.concat(F.substr(digits, F.lit(1), whole), F.lit("."), F.substr(digits, whole + 1))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, large).otherwise(small))
    return F.when(s.rlike(sci), plain).otherwise(s)


def write_report(positioned: DataFrame, path: str, by: str | None = None) -> None:
    """Write a positioned profile as CSV with the report's header, rows in position order.

    ``positioned`` has ``position`` plus the profile columns.  Files hold ranges of positions in order,
    each with the header line, which readers skip; adaptive execution merges a small report into one.
    With ``by``, each value of that column has a report in a folder of its own, and only those written now are replaced.
    """
    header = schemas.REPORT_HEADER
    out = positioned.select(
        F.col("position").alias(header[0]),
        F.col("name").alias(header[1]),
        F.col("branded_food_category").alias(header[2]),
        F.col("sample_size").alias(header[3]),
        plain_decimal(F.col("avg_amount")).alias(header[4]),
        F.col("unit_name").alias(header[5]),
        *([by] if by else []),
    )
    if by:
        (out.repartition(by).sortWithinPartitions(by, header[0]).write.mode("overwrite").options(**REPORT_CSV_OPTIONS)
            .option("partitionOverwriteMode", "dynamic").partitionBy(by).csv(path))
        return
    out.repartitionByRange(F.col(header[0])).sortWithinPartitions(header[0]) \
        .write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report back: the unnamed first column becomes ``position``; empty fields are NULL."""
    return (spark.read.schema(REPORT_READ_SCHEMA).options(**REPORT_CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
