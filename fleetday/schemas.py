"""Fixed schemas and column names shared by every job.

The names are the wire format of the booking service: the payload is one
JSON object of six text fields and the stage table keeps seven columns.
"""

from pyspark.sql import types as T

# The six text fields of a reservation message, in wire order.
PAYLOAD_FIELDS = ["cod_reserva", "agencia", "dt_retirada", "cod_grupo", "dt_geracao", "dt_devolucao"]

# The seven stage-table columns, in table order.
STAGE_COLUMNS = ["cod_reserva", "agencia", "dt_retirada", "cod_grupo", "dt_geracao_f", "dt_devolucao", "dt_geracao"]

# Where a message sits in the topic; rows sharing these are copies of one message.
POSITION_COLUMNS = ["topic", "partition", "offset"]

# The seven car groups the booking service sells.
KNOWN_GROUPS = ["A", "B", "C", "F", "FX", "GC", "GX"]

# Share of each car group in generated bookings, in the order of KNOWN_GROUPS.
GROUP_WEIGHTS = [0.10, 0.20, 0.25, 0.10, 0.15, 0.10, 0.10]

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["malformed_json", "missing_field", "bad_date", "bad_timestamp"]

DATE_TEXT_FORMAT = "yyyy-MM-dd"
CREATION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DAY_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

STAGE_SCHEMA = T.StructType([
    T.StructField("cod_reserva", T.StringType()),
    T.StructField("agencia", T.StringType()),
    T.StructField("dt_retirada", T.DateType()),
    T.StructField("cod_grupo", T.StringType()),
    T.StructField("dt_geracao_f", T.TimestampType()),
    T.StructField("dt_devolucao", T.DateType()),
    T.StructField("dt_geracao", T.StringType()),
])

BOOKING_SCHEMA = T.StructType([
    T.StructField("cod_reserva", T.StringType()),
    T.StructField("agencia", T.StringType()),
    T.StructField("dt_retirada", T.DateType()),
    T.StructField("cod_grupo", T.StringType()),
    T.StructField("dt_geracao", T.TimestampType()),
    T.StructField("dt_devolucao", T.DateType()),
])

PEOPLE_SCHEMA = T.StructType([
    T.StructField("firstname", T.StringType(), True),
    T.StructField("middlename", T.StringType(), True),
    T.StructField("lastname", T.StringType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("salary", T.IntegerType(), True),
])
