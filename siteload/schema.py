"""Field names, types and fixed values of the ranking-file format."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve field names of a ranking file, in file order.
SITE_FIELDS = [
    "GlobalRank",
    "TldRank",
    "Domain",
    "TLD",
    "RefSubNets",
    "RefIPs",
    "IDN_Domain",
    "IDN_TLD",
    "PrevGlobalRank",
    "PrevTldRank",
    "PrevRefSubNets",
    "PrevRefIPs",
]

# The exact header line of a ranking file.
HEADER_LINE = ",".join(SITE_FIELDS)

# The field whose text equal to its own name marks a header row.
SENTINEL_FIELD = "GlobalRank"

# The join and group key of the loads.
KEY_FIELD = "TLD"

# Integer columns of the main (enriched) load; the rest are text.
MAIN_INTEGER_FIELDS = [
    "GlobalRank",
    "TldRank",
    "RefSubNets",
    "RefIPs",
    "PrevGlobalRank",
    "PrevTldRank",
    "PrevRefSubNets",
    "PrevRefIPs",
]

# Integer columns of the plain (single-table) load; the rest are text.
PLAIN_INTEGER_FIELDS = ["GlobalRank", "TldRank", "PrevGlobalRank", "PrevTldRank"]

# A record needs at least this many fields to have a key.
MIN_FIELDS = 4

# Description given to a record whose key has no lookup entry.
DEFAULT_DESCRIPTION = "No Description Found"

# Name of the description column of the site table.
DESCRIPTION_FIELD = "TLD_DESC"


def typed_site_schema(integer_fields):
    """The 12 site columns with the given integer columns as bigint."""
    return StructType(
        [
            StructField(f, LongType() if f in integer_fields else StringType(), True)
            for f in SITE_FIELDS
        ]
    )


def site_table_schema():
    """Schema of the enriched site table: 12 typed columns and the description."""
    return StructType(
        typed_site_schema(MAIN_INTEGER_FIELDS).fields
        + [StructField(DESCRIPTION_FIELD, StringType(), True)]
    )


KEY_COUNT_SCHEMA = StructType(
    [StructField("TLD", StringType(), True), StructField("Count", LongType(), False)]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("id", StringType(), False),
        StructField("FileName", StringType(), True),
        StructField("RecordCount", LongType(), False),
        StructField("LoadTimeStamp", TimestampType(), True),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("uri", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
        StructField("reason", StringType(), True),
        StructField("is_bad", BooleanType(), True),
    ]
)

# Storage notifications: the event type of a completely written object, the
# bucket files land in, and the scheme of object addresses.
FINALIZE_EVENT = "object.finalize"
LANDING_BUCKET = "rank-landing-01"
URI_SCHEME = "objstore://"
