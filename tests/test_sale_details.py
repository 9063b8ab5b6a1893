"""Order lines joined to their orders, whatever comes first. The change log is made up for the test."""

from __future__ import annotations

import json

from shoplens.schemas import TABLES
from shoplens.streaming.sale_details import SalePaths, fold_sale_details, read_sale_details, sale_batch


def _entry(seq, table, event, **values):
    columns = [{"name": k, "value": v} for k, v in values.items()]
    side = "beforeColumns" if event == "DELETE" else "afterColumns"
    text = json.dumps({"eventType": event, "rowDatas": [{side: columns}]})
    return seq, "ROWDATA", "shopdb", table, None, text


LOG = [
    _entry(1, "order_detail", "INSERT", id="d1", order_id="o1", sku_name="cup"),
    _entry(2, "order_info", "INSERT", id="o1", order_status="new"),
    _entry(3, "order_detail", "INSERT", id="d2", order_id="o1", sku_name="pot"),
    _entry(4, "order_info", "UPDATE", id="o1", order_status="paid"),
    _entry(5, "order_detail", "UPDATE", id="d2", order_id="o2", sku_name="pan"),
    _entry(6, "order_info", "INSERT", id="o2", order_status="new"),
    _entry(7, "order_detail", "INSERT", id="d3", order_id="o2"),
    _entry(8, "order_detail", "DELETE", id="d3", order_id="o2"),
    _entry(9, "order_info", "DELETE", id="o2"),
    _entry(10, "order_detail", "INSERT", order_id="o1"),
    (11, "ROWDATA", "shopdb", "order_info", None, "{broken"),
]
EXPECTED = [("d1", "o1", "cup", "paid", True), ("d2", "o2", "pan", None, False)]


def _apply(spark, base, batches):
    paths = SalePaths(f"{base}/changes", f"{base}/details", f"{base}/rejects", f"{base}/checkpoint")
    for key, entries in batches:
        sale_batch(paths)(spark.createDataFrame(entries, TABLES["change_entries"]), key)
    return paths


def _rows(spark, paths):
    return sorted((r.detail_id, r.order_id, r.sku_name, r.order_status, r.order_found)
                  for r in read_sale_details(spark, paths.details).collect())


def test_details_do_not_depend_on_batches_or_replays(spark, tmp_path):
    thirds = [("a", LOG[:3]), ("b", LOG[3:7]), ("c", LOG[7:]), ("c", LOG[7:]), ("d", LOG[2:5])]
    paths = _apply(spark, f"{tmp_path}/parts", thirds)
    assert _rows(spark, paths) == EXPECTED
    assert spark.read.parquet(paths.quarantine).select("seq").distinct().count() == 1
    fold_sale_details(spark, paths)
    assert _rows(spark, paths) == EXPECTED
    assert _rows(spark, _apply(spark, f"{tmp_path}/backwards", [("a", LOG[6:]), ("b", LOG[:6])])) == EXPECTED
