"""Declared schemas: input tables, JSON records and stored tables.

Nothing is inferred. Input tables are read with these schemas, JSON text is
parsed with them, and stored tables are read back with them, so day and hour
stay zero-padded text instead of being guessed as dates and integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()

# Exact decimal used for money; sums stay exact and are returned as DOUBLE. An amount with more
# digits than this is kept beside it, in ``largeAmount``, as the nearest DOUBLE.
AMOUNT_TYPE = T.DecimalType(38, 18)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- input tables -----------------------------------------------------------

TOPIC_TABLE = _struct([("topic", S), ("kafka_partition", I), ("kafka_offset", L),
                       ("broker_time", TS), ("value", S)])

TABLES: dict[str, T.StructType] = {
    "log_messages": TOPIC_TABLE,
    "order_messages": TOPIC_TABLE,
    "log_posts": _struct([("post_id", L), ("received_at", TS), ("collector", S), ("body", S)]),
    "change_entries": _struct([("seq", L), ("entry_type", S), ("schema_name", S), ("table_name", S),
                               ("execute_time", TS), ("store_value", S)]),
    "active_user_sets": _struct([("set_key", S), ("member", S)]),
    "movie_docs": _struct([
        ("id", L), ("movie_name", S),
        ("actor_list", T.ArrayType(_struct([("id", L), ("name", S)]))),
        ("director", _struct([("id", L), ("name", S)])),
        ("rating", T.DoubleType()),
    ]),
    "search_queries": _struct([("query_id", L), ("query_text", S)]),
}

# ---- JSON records -----------------------------------------------------------

# Every field but ts is read as text: a JSON number becomes its digits, so
# `uid` survives either encoding. `ts` is kept as a VARIANT so a JSON integer
# (any sign) can be told apart from a string, which must be digits only.
STARTUP_FIELDS = ["type", "mid", "uid", "os", "appid", "area", "ch", "vs", "ts"]
STARTUP_RECORD = _struct([(f, T.VariantType() if f == "ts" else S) for f in STARTUP_FIELDS])

EVENT_FIELDS = ["type", "mid", "uid", "os", "appid", "area", "evid", "pgid", "npgid", "itemid", "ts"]
EVENT_RECORD = _struct([(f, T.VariantType() if f == "ts" else S) for f in EVENT_FIELDS])

# The 18 order fields, in the order of the stored record.
ORDER_FIELDS = ["area", "consignee", "orderComment", "consigneeTel", "operateTime", "orderStatus",
                "paymentWay", "userId", "imgUrl", "totalAmount", "expireTime", "deliveryAddress",
                "createTime", "trackingNo", "parentOrderId", "outTradeNo", "id", "tradeBody"]
# The amount may be a string or a number, and the time must be a string: both keep their JSON kind.
ORDER_RECORD = _struct([(f, T.VariantType() if f in ("totalAmount", "createTime") else S) for f in ORDER_FIELDS])

CHANGE_COLUMN = _struct([("name", S), ("value", S)])
CHANGE_ROW = _struct([("beforeColumns", T.ArrayType(CHANGE_COLUMN)), ("afterColumns", T.ArrayType(CHANGE_COLUMN))])
ROW_CHANGE_RECORD = _struct([("eventType", T.VariantType()), ("rowDatas", T.ArrayType(CHANGE_ROW))])

# ---- stored tables ----------------------------------------------------------

# Source position of each fact: the topic partition and offset it was read
# from and the broker time. It traces a fact back to its message and tells
# repeated messages (new offsets) from replayed batches (same offsets).
SOURCE_POSITION = [("kafka_partition", I), ("kafka_offset", L), ("broker_time", TS)]

STARTUP_FACT = _struct([("mid", S), ("uid", S), ("appid", S), ("area", S), ("os", S), ("ch", S),
                        ("logType", S), ("vs", S), ("logDate", S), ("logHour", S),
                        ("logHourMinute", S), ("ts", L)] + SOURCE_POSITION)

ORDER_FACT = _struct([(f, AMOUNT_TYPE if f == "totalAmount" else S) for f in ORDER_FIELDS]
                     + [("largeAmount", T.DoubleType()), ("createDate", S), ("createHour", S), ("createHourMinute", S)]
                     + SOURCE_POSITION)

ACTIVE_USERS = _struct([("logDate", S), ("uid", S)])

REJECTS = _struct([("source", S), ("position", S), ("raw", S), ("reason", S)])
