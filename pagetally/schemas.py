"""Schemas of the datasets the package reads and writes."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# A clean record, one per kept dump line; also the column order of clean CSV files.
CLEAN_RECORD = StructType(
    [
        StructField("Language", StringType()),
        StructField("Page", StringType()),
        StructField("View_count", LongType()),
        StructField("Bytes_transferred", LongType()),
        StructField("Date_time", StringType()),
    ]
)
CLEAN_COLUMNS = tuple(CLEAN_RECORD.fieldNames())

# Clean CSV files read as text: counts stay strings until they are checked.
CLEAN_CSV_TEXT = StructType([StructField(f.name, StringType()) for f in CLEAN_RECORD.fields])

# The fact table: summed views per language, page and hour.
FACT = StructType(
    [
        StructField("Language", StringType()),
        StructField("Page", StringType()),
        StructField("Total_views", LongType()),
        StructField("Date_time", StringType()),
    ]
)
FACT_COLUMNS = tuple(FACT.fieldNames())

# Report columns.
TOP_PAGES_COLUMNS = ("Language", "Page", "Date_time", "Total_views", "rank")
CHANGE_COLUMNS = ("Page", "Language", "Change")

# Header of clean CSV files, and the older spelling still found in old runs.
CSV_HEADER = ",".join(CLEAN_COLUMNS)
CSV_HEADER_OLD = "Language,Page,View_count,Bytes_transferred,Data_time"
