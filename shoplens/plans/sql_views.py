"""SQL statements of the parsed inputs, for the reference SQL of the queries.

DuckDB dialect over views named after the input tables. They state the
acceptance rules of the parsers in SQL: a message is a JSON object, ``ts``
is a non-negative JSON integer or digit string, an amount is NULL, '' or a
plain decimal, and a creation time has a second space-separated piece
holding ':'.
"""

# Accepted startup messages with UTC time parts.
STARTUP_ROWS_SQL = r"""
startup_json AS (
  SELECT kafka_partition, kafka_offset, broker_time,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM log_messages WHERE topic = 'app_startup'
),
startup_rows AS (
  SELECT kafka_partition, kafka_offset, broker_time,
         j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.os' AS os, j->>'$.appid' AS appid,
         j->>'$.area' AS area, j->>'$.ch' AS ch, j->>'$.vs' AS vs, j->>'$.type' AS logType,
         CAST(j->>'$.ts' AS BIGINT) AS ts,
         strftime(epoch_ms(CAST(j->>'$.ts' AS BIGINT)), '%Y-%m-%d') AS logDate,
         strftime(epoch_ms(CAST(j->>'$.ts' AS BIGINT)), '%H') AS logHour,
         strftime(epoch_ms(CAST(j->>'$.ts' AS BIGINT)), '%H:%M') AS logHourMinute
  FROM startup_json
  WHERE json_type(j) = 'OBJECT'
    AND (json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
         OR (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j->>'$.ts', '[0-9]+')))
)"""

# Accepted orders (object, amount NULL/absent/''/decimal) before any time check.
ORDER_ROWS_SQL = r"""
order_json AS (
  SELECT kafka_partition, kafka_offset, broker_time,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM order_messages
),
order_rows AS (
  SELECT kafka_partition, kafka_offset, broker_time,
         j->>'$.id' AS id, j->>'$.userId' AS userId, j->>'$.orderStatus' AS orderStatus,
         j->>'$.paymentWay' AS paymentWay, j->>'$.consignee' AS consignee,
         j->>'$.consigneeTel' AS consigneeTel, j->>'$.deliveryAddress' AS deliveryAddress,
         j->>'$.area' AS area, j->>'$.createTime' AS createTime,
         CASE WHEN j->>'$.totalAmount' <> '' THEN CAST(j->>'$.totalAmount' AS DECIMAL(38, 10)) END AS totalAmount
  FROM order_json
  WHERE json_type(j) = 'OBJECT'
    AND (j->>'$.totalAmount' IS NULL OR j->>'$.totalAmount' = ''
         OR regexp_full_match(j->>'$.totalAmount', '[+-]?[0-9]+(\.[0-9]+)?'))
),
order_fact_rows AS (
  SELECT *, split_part(createTime, ' ', 1) AS createDate,
         split_part(split_part(createTime, ' ', 2), ':', 1) AS createHour
  FROM order_rows
  WHERE strpos(split_part(createTime, ' ', 2), ':') > 0
)"""
