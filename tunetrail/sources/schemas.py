"""Declared schemas of every stored dataset.

Schemas are declared rather than inferred: inference from partition folders
would turn a username such as 007 into the integer 7.
"""

from pyspark.sql import types as T

PLAY_ENTRY = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("played_at", T.LongType()),
        T.StructField("now_playing", T.BooleanType()),
    ]
)

LISTENS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("start_song", T.LongType()),
    ]
)

DATE_PARTS = [
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
]

DATED_LISTENS = T.StructType(LISTENS.fields + DATE_PARTS)

PLAY_PAGES = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("tracks", T.ArrayType(PLAY_ENTRY)),
    ]
)

FRIENDS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("friend", T.StringType()),
        T.StructField("list_order", T.LongType()),
    ]
)

TRACK_INFO = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("duration", T.LongType()),
    ]
)

# A catalog as built by this library: one row per case-folded track.
CATALOG = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("duration", T.LongType()),
        T.StructField("lookup_ok", T.BooleanType()),
    ]
)

DATED_CATALOG = T.StructType(CATALOG.fields + DATE_PARTS)

# Snapshots written by the earlier ingestion, without lookup_ok.
LEGACY_CATALOG = T.StructType(
    [f for f in CATALOG.fields if f.name != "lookup_ok"] + DATE_PARTS
)

INGEST_STATE = T.StructType([T.StructField("value", T.StringType())])

SESSIONS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("session", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("start_song", T.TimestampType()),
        T.StructField("end_song", T.TimestampType()),
        T.StructField("artist", T.StringType()),
        T.StructField("duration", T.LongType()),
        T.StructField("start_after", T.LongType()),
    ]
)

def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of schema with one more field; the shared schemas are never changed."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


TABLES = {
    "listens": LISTENS,
    "play_pages": PLAY_PAGES,
    "friends": FRIENDS,
    "track_info": TRACK_INFO,
    "catalog": LEGACY_CATALOG,
    "ingest_state": INGEST_STATE,
}
