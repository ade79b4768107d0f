"""Conforming differently shaped sources to one schema, and small column helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas


def display_name(last: str | Column, first: str | Column) -> Column:
    """'last, first'; NULL when either part is NULL."""
    return F.concat(F.col(last) if isinstance(last, str) else last, F.lit(", "),
                    F.col(first) if isinstance(first, str) else first)


def composite_key(*parts: Column, sep: str = "_") -> Column:
    """Parts joined by ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.concat(*pieces)


def split_part_after(c: str | Column, sep: str = " - ") -> Column:
    """The part after the first ``sep``, up to any next ``sep``; NULL without a separator."""
    col = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(col, re.escape(sep), -1), 1)


def midpoint(lower: str | Column, upper: str | Column) -> Column:
    """Midpoint of an interval; NULL when either bound is NULL."""
    lo = F.col(lower) if isinstance(lower, str) else lower
    hi = F.col(upper) if isinstance(upper, str) else upper
    return (lo + hi) / 2


def _to_common(df: DataFrame, county: str, columns: dict[str, Column]) -> DataFrame:
    typed = [F.lit(county).alias("county")]
    for field in schemas.RESTAURANT_COMMON.fields:
        if field.name in ("county", "id"):
            continue
        typed.append(columns[field.name].cast(field.dataType).alias(field.name))
    out = df.select(*typed)
    return out.withColumn("id", composite_key(F.col("state"), F.col("county"), F.col("datasetId")))


def conform_flat(flat: DataFrame, county: str = "Wake") -> DataFrame:
    """The flat restaurant extract in the common 15-column schema."""
    c = F.col
    return _to_common(flat, county, {
        "datasetId": c("HSISID"), "name": c("NAME"), "address1": c("ADDRESS1"), "address2": c("ADDRESS2"),
        "city": c("CITY"), "state": c("STATE"), "zip": c("POSTALCODE"), "tel": c("PHONENUMBER"),
        "dateStart": c("RESTAURANTOPENDATE"), "dateEnd": F.lit(None), "type": c("FACILITYTYPE"),
        "geoX": c("X"), "geoY": c("Y"),
    })


def conform_nested(nested: DataFrame, county: str = "Durham") -> DataFrame:
    """The nested restaurant records in the common 15-column schema."""
    def f(name: str) -> Column:
        return F.col(f"fields.{name}")

    return _to_common(nested, county, {
        "datasetId": f("id"), "name": f("premise_name"), "address1": f("premise_address1"),
        "address2": f("premise_address2"), "city": f("premise_city"), "state": f("premise_state"),
        "zip": f("premise_zip"), "tel": f("premise_phone"), "dateStart": f("opening_date"),
        "dateEnd": f("closing_date"), "type": split_part_after(f("type_description")),
        "geoX": F.get(f("geolocation"), 0), "geoY": F.get(f("geolocation"), 1),
    })


def harmonize(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Both restaurant sources in one table, every input row kept, tagged by county."""
    return conform_flat(flat).unionByName(conform_nested(nested))
