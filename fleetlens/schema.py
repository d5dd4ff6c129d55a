"""Fixed schemas of the telemetry data model.

The envelope is the row a message broker source delivers; the record is the JSON position report
carried in the envelope's value; the flat telemetry row is what the decoders produce and what the
archive stores. Schemas are declared, never inferred, so a bad payload cannot change them.
"""

from pyspark.sql import types as T

#: Broker envelope, as a Kafka source delivers it (and as it is archived to parquet).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: The JSON position report: device time in epoch milliseconds, vehicle id, fleet, position, state.
#: Field names are case-sensitive; every field is nullable.
RECORD_SCHEMA = T.StructType([
    T.StructField("timeStamp", T.DoubleType()),
    T.StructField("vin", T.StringType()),
    T.StructField("fleet", T.StringType()),
    T.StructField("geoData", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("carStateData", T.StructType([
        T.StructField("state", T.StringType()),
    ])),
])

#: Flat archived telemetry.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("device_ts", T.TimestampType()),
    T.StructField("vin", T.StringType()),
    T.StructField("fleet", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("state", T.StringType()),
])

#: A decoded envelope, as the ingest stream lands it.
TELEMETRY_SCHEMA = ("topic string, partition int, seq long, ingest_ts timestamp, device_ts timestamp, key_vin string, "
                    "vin string, fleet string, latitude double, longitude double, state string")

#: Columns of a decoded envelope (one row per message).
DECODED_COLUMNS = ["topic", "partition", "seq", "ingest_ts", "device_ts", "key_vin", "vin", "fleet",
                   "latitude", "longitude", "state"]

#: The two booking states a valid report carries, spelled exactly.
VALID_STATES = ["available", "booked"]

#: Identity of a message: rows equal in these columns are copies of one message.
MESSAGE_ID = ["topic", "partition", "offset"]
