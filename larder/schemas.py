"""Declared schemas of every table the jobs read or write.

Reading with a declared schema skips inference passes and pins column types,
so a change in the files shows up as an error instead of a silent type drift.
"""

from pyspark.sql import types as T

# Release dump tables.
NUTRIENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("nutrient_nbr", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

FOOD_CATEGORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
])

FOOD = T.StructType([
    T.StructField("fdc_id", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("food_category_id", T.LongType()),
    T.StructField("publication_date", T.StringType()),
    T.StructField("release_date", T.DateType()),
])

BRANDED_FOOD = T.StructType([
    T.StructField("fdc_id", T.StringType()),
    T.StructField("brand_owner", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("gtin_upc", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("serving_size", T.DoubleType()),
    T.StructField("serving_size_unit", T.StringType()),
    T.StructField("branded_food_category", T.StringType()),
    T.StructField("market_country", T.StringType()),
    T.StructField("release_date", T.DateType()),
])

FOOD_NUTRIENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fdc_id", T.LongType()),
    T.StructField("nutrient_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("data_points", T.IntegerType()),
    T.StructField("derivation_id", T.IntegerType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("footnote", T.StringType()),
    T.StructField("release_date", T.DateType()),
])

# REST extract: one row per fetch of one food id.
API_PAYLOAD = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("chunk_start", T.LongType()),
    T.StructField("chunk_end", T.LongType()),
    T.StructField("fdc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

# Warehouse tables, in load (column) order.
WAREHOUSE_FOOD = T.StructType([
    T.StructField("fdc_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("publicationDate", T.StringType()),
    T.StructField("brandOwner", T.StringType()),
    T.StructField("brandedFoodCategory", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("marketCountry", T.StringType()),
    T.StructField("servingSize", T.DoubleType()),
    T.StructField("servingSizeUnit", T.StringType()),
])

WAREHOUSE_NUTRIENTS = T.StructType([
    T.StructField("fdc_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("nutrient_id", T.IntegerType()),
    T.StructField("nutrient_number", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("unitName", T.StringType()),
])

# Longest ingredients text the warehouse column holds.
INGREDIENTS_MAX_CHARS = 2048

# Tutorial inputs.
RELEASE_ARCHIVE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RESTAURANT_FLAT = T.StructType([
    T.StructField("OBJECTID", T.LongType()),
    T.StructField("HSISID", T.StringType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("ADDRESS1", T.StringType()),
    T.StructField("ADDRESS2", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("POSTALCODE", T.StringType()),
    T.StructField("PHONENUMBER", T.StringType()),
    T.StructField("RESTAURANTOPENDATE", T.StringType()),
    T.StructField("FACILITYTYPE", T.StringType()),
    T.StructField("PERMITID", T.LongType()),
    T.StructField("X", T.DoubleType()),
    T.StructField("Y", T.DoubleType()),
    T.StructField("GEOCODESTATUS", T.StringType()),
])

RESTAURANT_NESTED = T.StructType([
    T.StructField("datasetid", T.StringType()),
    T.StructField("recordid", T.StringType()),
    T.StructField("record_timestamp", T.TimestampType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("fields", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("premise_name", T.StringType()),
        T.StructField("premise_address1", T.StringType()),
        T.StructField("premise_address2", T.StringType()),
        T.StructField("premise_city", T.StringType()),
        T.StructField("premise_state", T.StringType()),
        T.StructField("premise_zip", T.StringType()),
        T.StructField("premise_phone", T.StringType()),
        T.StructField("opening_date", T.StringType()),
        T.StructField("closing_date", T.StringType()),
        T.StructField("type_description", T.StringType()),
        T.StructField("geolocation", T.ArrayType(T.DoubleType())),
    ])),
])

# The common restaurant schema both sources are conformed to.
RESTAURANT_COMMON = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("datasetId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address1", T.StringType()),
    T.StructField("address2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("tel", T.StringType()),
    T.StructField("dateStart", T.StringType()),
    T.StructField("dateEnd", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("geoX", T.DoubleType()),
    T.StructField("geoY", T.DoubleType()),
    T.StructField("id", T.StringType()),
])

BREWERY_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

BIRTH_RATE = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("county", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("birth_rate", T.DoubleType()),
    T.StructField("lower_confidence_limit", T.DoubleType()),
    T.StructField("upper_confidence_limit", T.DoubleType()),
])

AUTHOR = T.StructType([
    T.StructField("author_id", T.LongType()),
    T.StructField("lname", T.StringType()),
    T.StructField("fname", T.StringType()),
    T.StructField("book_count", T.IntegerType()),
])

# Nutrient profile report as a table; the CSV form adds a 0-based index column.
PROFILE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("branded_food_category", T.StringType()),
    T.StructField("sample_size", T.LongType()),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("unit_name", T.StringType()),
])

REPORT_HEADER = ["", "name", "branded_food_category", "sample_size", "avg(amount) per 100g", "unit_name"]

TABLES = {
    "nutrient": NUTRIENT,
    "food_category": FOOD_CATEGORY,
    "food": FOOD,
    "branded_food": BRANDED_FOOD,
    "food_nutrient": FOOD_NUTRIENT,
    "api_payload": API_PAYLOAD,
    "release_archive": RELEASE_ARCHIVE,
    "restaurant_flat": RESTAURANT_FLAT,
    "restaurant_nested": RESTAURANT_NESTED,
    "brewery_line": BREWERY_LINE,
    "birth_rate": BIRTH_RATE,
    "author": AUTHOR,
}

# Tables of the dump that carry a release_date.
RELEASE_TABLES = ("food_nutrient", "food", "branded_food")
