"""Change-log queries: decoding, the order relay, current order state and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.json import DECIMAL_TEXT, evaluate_once
from shoplens.functions.names import snake_to_lower_camel
from shoplens.functions.timeparts import text_parts, text_time_ok
from shoplens.operators import cdc
from shoplens.operators.metrics import order_amount
from shoplens.schemas import AMOUNT_TYPE
from shoplens.session import work_dir
from shoplens.sinks.files import write_batch
from shoplens.sinks.history import add_changes, read_history
from shoplens.sinks.topics import read_topics
from shoplens.sources.tables import read_table, stream_table
from shoplens.streaming.relays import NEW_ORDER_TOPIC, RelayPaths, start_order_relay
from shoplens.streaming.runner import drain


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_entries")


def cdc_drop_txn_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data entries of the change log, replays kept."""
    return cdc.drop_txn_markers(_entries(spark, data_dir)).select("seq", "entry_type", "schema_name", "table_name")


def cdc_decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded data entries: table, event type, number of rows and of after-image columns."""
    after = F.aggregate(F.col("rows"), F.lit(0),
                        lambda acc, r: acc + F.coalesce(F.size(r["afterColumns"]), F.lit(0)).cast("int"))
    size = F.greatest(F.size("rows"), F.lit(0))  # size(NULL) is -1
    return cdc.decoded_changes(_entries(spark, data_dir)).select(
        "seq", "table_name", "event_type", size.cast("int").alias("row_count"), after.cast("int").alias("after_columns"))


def cdc_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data entries that do not decode, with seq and reason."""
    return cdc.change_rejects(_entries(spark, data_dir))


def cdc_filter_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded INSERTs into order_info, in any schema."""
    return cdc.order_inserts(_entries(spark, data_dir), schema=None).select(
        "seq", "schema_name", F.size("rows").cast("int").alias("row_count"))


def cdc_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and value of every after-image column of inserted orders.

    Rows that repeat a column name are left out (see ``cdc_after_image_rejects``).
    """
    images = cdc.after_images(cdc.order_inserts(_entries(spark, data_dir)))
    good = images.filter(~cdc.has_repeated_names(F.transform("columns", lambda c: c["name"])))
    return good.select("seq", "row_index", F.explode("columns").alias("c")).select(
        "seq", "row_index", F.col("c.name").alias("column_name"), F.col("c.value").alias("column_value"))


def cdc_after_image_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    images = cdc.after_images(cdc.order_inserts(_entries(spark, data_dir)))
    return (images.filter(cdc.has_repeated_names(F.transform("columns", lambda c: c["name"])))
            .select("seq", "row_index", F.lit("repeated column name").alias("reject_reason")))


def keys_to_camel_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct before/after column name with its lowerCamel form."""
    changes = cdc.classify_changes(_entries(spark, data_dir)).filter(F.col("rows").isNotNull())
    rows = changes.select(F.explode("rows").alias("r"))
    names = rows.select(F.explode(F.concat(F.coalesce("r.beforeColumns", F.array()),
                                           F.coalesce("r.afterColumns", F.array()))).alias("c"))
    return (names.select(F.col("c.name").alias("name")).filter(F.col("name").isNotNull()).distinct()
            .select("name", snake_to_lower_camel(F.col("name")).alias("camel")))


def relayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relay's new-order messages (including rows it had to reject)."""
    images = cdc.after_images(cdc.order_inserts(_entries(spark, data_dir)))
    return cdc.relay_messages(images)


def cdc_order_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One camelCase JSON new-order message per inserted order_info row of shopdb."""
    return (relayed_orders(spark, data_dir).filter(F.col("reject_reason").isNull())
            .select("seq", "row_index", "order_id", "message"))


def cdc_order_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and exact amounts per creation day, end to end from the change log.

    The change log streams through the order relay, which publishes one
    message per inserted row and quarantines undecodable entries. The
    published messages are then read back and kept when their creation time
    has a 'date HH:mm' part and their amount is '' (no amount) or a
    decimal; other orders are quarantined with a reason.
    """
    base = work_dir(spark, "cdc-totals")
    paths = RelayPaths(topics=f"{base}/topics", quarantine=f"{base}/quarantine", checkpoint=f"{base}/checkpoint")
    entries = cdc.subscribe(stream_table(spark, data_dir, "change_entries"), cdc.ORDER_SCHEMA, cdc.ORDER_TABLE)
    drain(start_order_relay(entries, paths, available_now=True))
    published = read_topics(spark, paths.topics).filter(F.col("topic") == NEW_ORDER_TOPIC)
    orders = evaluate_once(published, fields=F.from_json("value", T.MapType(T.StringType(), T.StringType())))
    ct, amount = F.col("fields")["createTime"], F.col("fields")["totalAmount"]
    reason = (F.when(~text_time_ok(ct), F.lit("createTime has no 'date HH:mm' part"))
              .when(amount.isNull() | ((amount != "") & ~amount.rlike(DECIMAL_TEXT)),
                    F.lit("totalAmount is not '' or a decimal number")))
    # Read and parsed once, for the quarantine and for the totals; of the messages only rejected ones are kept.
    orders = orders.withColumn("reject_reason", reason).select(
        "reject_reason", *[F.when(F.col("reject_reason").isNotNull(), F.col(c)).alias(c) for c in ("key", "value")],
        text_parts(ct)[0], F.when(amount != "", amount.try_cast(AMOUNT_TYPE)).alias("totalAmount"),
        F.when(amount.try_cast(AMOUNT_TYPE).isNull(), amount.try_cast("double")).alias("largeAmount")).checkpoint()
    write_batch(orders.filter(F.col("reject_reason").isNotNull()).select("key", "value", "reject_reason"),
                paths.quarantine + "/orders", [], "totals")
    parts = orders.filter(F.col("reject_reason").isNull())
    return parts.groupBy("createDate").agg(
        F.count(F.lit(1)).alias("orders"), order_amount(parts).alias("amount"),
        F.count_if(F.coalesce(F.col("totalAmount").cast("double"), F.col("largeAmount")).isNull()).alias("null_amounts"))


def order_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order, upserted by id into a stored state table.

    The change log is applied as one batch to an empty table, and the same
    batch is applied again to the result: the second state equals the
    first, since the change with the largest position decides and replays
    are identical.
    """
    base = work_dir(spark, "order-state")
    batch = cdc.latest_order_state(cdc.order_images(cdc.decoded_changes(_entries(spark, data_dir))))
    first = cdc.merge_order_state(batch.limit(0), batch)
    first.write.parquet(f"{base}/v1")
    second = cdc.merge_order_state(spark.read.schema(first.schema).parquet(f"{base}/v1"), batch)
    second.write.parquet(f"{base}/v2")
    return spark.read.schema(second.schema).parquet(f"{base}/v2")


def order_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of every order with the time it held, from a stored history.

    The log arrives in two batches, the later half first: what comes late takes
    its place among the stored changes. Undecodable entries are quarantined.
    """
    base = work_dir(spark, "order-history")
    entries = _entries(spark, data_dir)
    write_batch(cdc.change_rejects(entries), f"{base}/quarantine", [], "history")
    middle = entries.agg((F.min("seq") + F.max("seq")) / 2).first()[0] or 0
    for half in (entries.filter(F.col("seq") > middle), entries.filter(F.col("seq") <= middle)):
        add_changes(cdc.order_changes(cdc.decoded_changes(half)), f"{base}/history")
    return read_history(spark, f"{base}/history")


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, replays, rejects and changed rows per schema, table and event type."""
    changes = cdc.classify_changes(_entries(spark, data_dir))
    event = F.when(F.col("reject_reason").isNull(), F.col("event_type")).otherwise(F.lit("REJECTED"))
    per_seq = (changes.select("schema_name", "table_name", event.alias("event_type"), "seq",
                              F.when(F.col("reject_reason").isNull(), F.size("rows")).otherwise(0).alias("n"))
               .groupBy("schema_name", "table_name", "event_type", "seq")
               .agg(F.count(F.lit(1)).alias("occ"), F.max("n").alias("n")))
    return per_seq.groupBy("schema_name", "table_name", "event_type").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("occ").alias("occurrences"),
        F.sum("n").cast("bigint").alias("changed_rows"))


# ---- reference SQL ------------------------------------------------------------

CHANGE_ROWS_SQL = r"""changes AS (
  SELECT seq, entry_type, schema_name, table_name, store_value,
         CASE WHEN json_valid(store_value) THEN CAST(store_value AS JSON) END AS j
  FROM change_entries WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')),
decoded AS (
  SELECT seq, schema_name, table_name, j->>'$.eventType' AS event_type, j->'$.rowDatas' AS rows
  FROM changes
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.eventType') = 'VARCHAR' AND json_type(j, '$.rowDatas') = 'ARRAY')"""

CDC_DROP_TXN_MARKERS_SQL = """SELECT seq, entry_type, schema_name, table_name FROM change_entries
WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')"""

CDC_DECODE_CHANGES_SQL = f"""WITH {CHANGE_ROWS_SQL}
SELECT seq, table_name, event_type, CAST(json_array_length(rows) AS INTEGER) AS row_count,
       CAST(coalesce((SELECT sum(json_array_length(r, '$.afterColumns'))
                      FROM (SELECT unnest(CAST(rows AS JSON[])) AS r)), 0) AS INTEGER) AS after_columns
FROM decoded"""

CDC_FILTER_INSERTS_SQL = f"""WITH {CHANGE_ROWS_SQL}
SELECT seq, schema_name, CAST(json_array_length(rows) AS INTEGER) AS row_count FROM decoded
WHERE table_name = 'order_info' AND event_type = 'INSERT'"""

CHANGE_LOG_AUDIT_SQL = f"""WITH {CHANGE_ROWS_SQL},
labelled AS (
  SELECT c.schema_name, c.table_name, coalesce(d.event_type, 'REJECTED') AS event_type, c.seq,
         coalesce(json_array_length(d.rows), 0) AS n
  FROM changes c LEFT JOIN (SELECT DISTINCT seq, event_type, rows FROM decoded) d USING (seq)),
per_seq AS (SELECT schema_name, table_name, event_type, seq, count(*) AS occ, max(n) AS n
            FROM labelled GROUP BY ALL)
SELECT schema_name, table_name, event_type, count(*) AS entries, sum(occ) AS occurrences,
       CAST(sum(n) AS BIGINT) AS changed_rows
FROM per_seq GROUP BY ALL"""

# Inserted order rows of shopdb.order_info, one per (occurrence, row), with their after-image columns.
INSERTED_ROWS_SQL = r"""occurrences AS (
  SELECT *, row_number() OVER () AS occ_id FROM decoded
  WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND event_type = 'INSERT'),
indexed AS (
  SELECT seq, occ_id, rows, unnest(range(CAST(json_array_length(rows) AS BIGINT))) AS row_index FROM occurrences),
image_columns AS (
  SELECT seq, occ_id, row_index,
         unnest(CAST(json_extract(rows, '$[' || row_index || '].afterColumns') AS JSON[])) AS col
  FROM indexed),
named AS (
  SELECT seq, occ_id, row_index, col->>'$.name' AS column_name, col->>'$.value' AS column_value
  FROM image_columns),
repeated AS (
  SELECT occ_id, row_index FROM named GROUP BY occ_id, row_index
  HAVING count(column_name) > count(DISTINCT column_name)),
good AS (
  SELECT n.* FROM named n
  WHERE NOT EXISTS (SELECT 1 FROM repeated r WHERE r.occ_id = n.occ_id AND r.row_index = n.row_index))"""

CDC_AFTER_IMAGES_SQL = f"""WITH {CHANGE_ROWS_SQL}, {INSERTED_ROWS_SQL}
SELECT seq, CAST(row_index AS INTEGER) AS row_index, column_name, column_value FROM good"""

CDC_ORDER_TOTALS_BY_DAY_SQL = rf"""WITH {CHANGE_ROWS_SQL}, {INSERTED_ROWS_SQL},
orders AS (
  SELECT occ_id, row_index,
         max(column_value) FILTER (WHERE column_name = 'create_time') AS ct,
         max(column_value) FILTER (WHERE column_name = 'total_amount') AS amt
  FROM good GROUP BY occ_id, row_index),
kept AS (
  SELECT split_part(ct, ' ', 1) AS createDate,
         CASE WHEN amt <> '' THEN CAST(amt AS DECIMAL(38, 10)) END AS amount
  FROM orders
  WHERE strpos(split_part(ct, ' ', 2), ':') > 0
    AND (amt = '' OR regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?')))
SELECT createDate, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM kept GROUP BY createDate"""

KEYS_TO_CAMEL_CASE_SQL = r"""WITH changes AS (
  SELECT CASE WHEN json_valid(store_value) THEN CAST(store_value AS JSON) END AS j
  FROM change_entries WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')),
row_list AS (
  SELECT unnest(CAST(j->'$.rowDatas' AS JSON[])) AS r FROM changes
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.rowDatas') = 'ARRAY'),
cols AS (
  SELECT unnest(CAST(r->'$.beforeColumns' AS JSON[])) AS c FROM row_list
  UNION ALL SELECT unnest(CAST(r->'$.afterColumns' AS JSON[])) FROM row_list),
names AS (SELECT DISTINCT c->>'$.name' AS name FROM cols WHERE c->>'$.name' IS NOT NULL)
SELECT name, array_to_string(list_transform(string_split(name, '_'),
         lambda w, i: CASE WHEN i = 1 THEN lower(w) ELSE upper(w[1]) || lower(w[2:]) END), '') AS camel
FROM names"""

ORDER_VALUES_SQL = """changed AS (
  SELECT seq, event_type, rows, unnest(range(CAST(json_array_length(rows) AS BIGINT))) AS row_index
  FROM decoded
  WHERE schema_name = 'shopdb' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
images AS (
  SELECT seq, event_type, row_index,
         CAST(json_extract(rows, '$[' || row_index || '].' ||
              CASE WHEN event_type = 'DELETE' THEN 'beforeColumns' ELSE 'afterColumns' END) AS JSON[]) AS image
  FROM changed),
vals AS (
  SELECT seq, row_index, event_type = 'DELETE' AS deleted,
         list_filter(image, lambda x: x->>'$.name' = 'id')[1]->>'$.value' AS id,
         list_filter(image, lambda x: x->>'$.name' = 'order_status')[1]->>'$.value' AS order_status,
         list_filter(image, lambda x: x->>'$.name' = 'total_amount')[1]->>'$.value' AS total_amount
  FROM images)"""

ORDER_HISTORY_TABLE_SQL = f"""WITH {CHANGE_ROWS_SQL}, {ORDER_VALUES_SQL},
times AS (SELECT DISTINCT seq, execute_time FROM change_entries),
last_rows AS (
  SELECT * FROM vals WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, seq ORDER BY row_index DESC) = 1),
spans AS (
  SELECT id, seq, order_status, total_amount, deleted, execute_time AS valid_from,
         lead(execute_time) OVER (PARTITION BY id ORDER BY seq) AS valid_to
  FROM last_rows JOIN times USING (seq))
SELECT id, seq, order_status, total_amount, valid_from, valid_to FROM spans WHERE NOT deleted"""

ORDER_LATEST_STATE_SQL = f"""WITH {CHANGE_ROWS_SQL}, {ORDER_VALUES_SQL}
SELECT id, arg_max(order_status, seq * 1000000 + row_index) AS order_status,
       arg_max(total_amount, seq * 1000000 + row_index) AS total_amount,
       arg_max(deleted, seq * 1000000 + row_index) AS deleted, max(seq) AS last_seq
FROM vals WHERE id IS NOT NULL GROUP BY id"""

