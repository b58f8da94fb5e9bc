"""Declared schemas of the input tables; no job infers a schema."""

from pyspark.sql import types as T

INCIDENT_COLUMNS = [
    "crime_id", "date_str", "time_str", "city", "location", "latitude", "longitude",
    "crime_type", "number_of_crimes", "number_of_arrests", "arrest_made", "severity",
]

INCIDENTS = T.StructType([
    T.StructField("crime_id", T.StringType()),
    T.StructField("date_str", T.StringType()),
    T.StructField("time_str", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("number_of_crimes", T.IntegerType()),
    T.StructField("number_of_arrests", T.IntegerType()),
    T.StructField("arrest_made", T.StringType()),
    T.StructField("severity", T.StringType()),
])

INCIDENT_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("crime_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("arrest_made", T.StringType()),
    T.StructField("number_of_arrests", T.IntegerType()),
])

CITY_DIRECTORY = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("population", T.LongType()),
])

OFFENSE_CODES = T.StructType([
    T.StructField("crime_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("default_severity", T.StringType()),
    T.StructField("description", T.StringType()),
])

TABLES = {
    "incidents": INCIDENTS,
    "incident_feed": INCIDENT_FEED,
    "city_directory": CITY_DIRECTORY,
    "offense_codes": OFFENSE_CODES,
}

# Report column labels of the raw CSV export and the canonical names they map to.
CSV_HEADER_NAMES = {
    "Crime ID": "crime_id",
    "Date": "date_str",
    "Time": "time_str",
    "City": "city",
    "Location": "location",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Crime Type": "crime_type",
    "Number of Crimes": "number_of_crimes",
    "Number of Arrests": "number_of_arrests",
    "Arrest Made": "arrest_made",
    "Severity": "severity",
}
