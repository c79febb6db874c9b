"""Fixed schemas of the inputs the jobs read as text files (no inference)."""

from pyspark.sql import types as T

# Forum comment records: 21 nullable fields of a JSON-lines dump.
COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("archived", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("downs", T.LongType()),
        T.StructField("edited", T.StringType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("score_hidden", T.BooleanType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("ups", T.LongType()),
    ]
)

# Daily station observations, headerless CSV.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obstime", T.StringType()),
    ]
)

# Daily maximum temperature with station position, headerless CSV.
TMAX_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("elevation", T.FloatType()),
        T.StructField("tmax", T.FloatType()),
    ]
)

# Colour samples named by people, headerless CSV.
COLOUR_SCHEMA = T.StructType(
    [
        T.StructField("R", T.IntegerType()),
        T.StructField("G", T.IntegerType()),
        T.StructField("B", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)

# Parsed access-log rows as stored in the keyed table.
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Records as a message broker source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])
