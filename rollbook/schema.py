"""Explicit schemas for the data. Reading with them skips schema inference and prevents type drift."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MEMBER_SCHEMA = StructType(
    [
        StructField("member_id", LongType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("joined", LongType()),
        StructField("ip_address", StringType()),
        StructField("posts", IntegerType()),
        StructField("bday_day", IntegerType()),
        StructField("bday_month", IntegerType()),
        StructField("bday_year", IntegerType()),
        StructField("members_profile_views", IntegerType()),
        StructField("referred_by", LongType()),
    ]
)
MEMBER_TABLE = "member_details"
MEMBER_KEY = "member_id"
MEMBER_COLUMNS = tuple(MEMBER_SCHEMA.names)
MEMBER_VALUES = tuple(name for name in MEMBER_COLUMNS if name != MEMBER_KEY)
BIRTHDAY_COLUMNS = ("bday_day", "bday_month", "bday_year")
COUNTER_COLUMNS = ("posts", "members_profile_views")

# Member inserts and updates. A null in a member column means the value was not provided.
INCREMENT_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("received_at", TimestampNTZType()),
        *MEMBER_SCHEMA.fields,
    ]
)
DELIVERY_ORDER = ("batch_no", "row_id")

# Raw text from a folder of CSV files, one row per line. Line 1 of each file is its header.
LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_line", StringType()),
    ]
)

# Moderator labels: 1 for a junk account, 0 for a legitimate one.
LABEL_SCHEMA = StructType(
    [StructField("member_id", LongType()), StructField("junk", IntegerType())]
)

# Moderator labels for account pairs: 1 for the same person, 0 for different people.
REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("member_id", LongType()),
        StructField("other_id", LongType()),
        StructField("same_person", IntegerType()),
    ]
)
