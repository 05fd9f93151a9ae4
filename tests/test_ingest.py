"""The upload job, store-table saves and the workbook reader."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tijara.plans import ingest
from tijara.sources import sinks


def test_ingest_manifest(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{sf001}/upload_lines.parquet")
    aliases = spark.read.parquet(f"{sf001}/header_aliases.parquet")
    manifest = ingest.ingest_uploads(lines, aliases, out).collect()
    files = {r.file_path for r in lines.select("file_path").distinct().collect()}
    assert {m.file_path for m in manifest} == files
    for m in manifest:
        assert m.rows_saved <= m.data_lines
        assert m.success == (m.accepted and m.valid)
        if not m.accepted:
            assert m.error == "unsupported format" and m.rows_saved == 0
    saved = spark.read.parquet(f"{out}/order_lines")
    assert saved.count() == sum(m.rows_saved for m in manifest if m.table_name == "orders")


def test_replace_keeps_other_stores(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/customers"
    # Made-up customers of two stores.
    first = spark.createDataFrame([(1, "a", "A1"), (2, "a", "A2"), (3, "b", "B1")],
                                  "customer_id long, store_id string, customer_name string")
    sinks.save_store_table(first, path, "customers")
    sinks.save_store_table(spark.createDataFrame([(9, "a", "A9")], first.schema), path, "customers")
    got = sorted((r.store_id, r.customer_id) for r in spark.read.parquet(path).collect())
    assert got == [("a", 9), ("b", 3)]
    sinks.save_store_table(spark.createDataFrame([(4, "b", "B4")], first.schema), path, "customers", "append")
    assert spark.read.parquet(path).where(F.col("store_id") == "b").count() == 2


def test_missing_required_column_is_refused(spark):
    df = spark.createDataFrame([(1, "a")], "customer_id long, store_id string")
    try:
        sinks.save_store_table(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/c", "customers")
    except ValueError as e:
        assert "customer_name" in str(e)
    else:
        raise AssertionError("a table without customer_name was saved")


def _xlsx(path, shared, sheet_xml, styles=None):
    # A made-up minimal workbook for the test.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/'
                                      f'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" '
                                      f'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                                                 '2006/relationships"><Relationship Id="rId1" Type="ws" '
                                                 'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
        if styles:
            z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}">{styles}</styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')


def test_aliases_and_store_load(spark, sf001):
    from tijara.sources import tables
    df = spark.createDataFrame([(1, "s", "Cable", 20.0)], "product_id long, store_id string, name string, price double")
    assert tables.resolve_aliases(df, "products").columns == ["product_id", "store_id", "product_name", "selling_price"]
    one = tables.load_store(spark, sf001, "st000-00001", ("order_lines", "customers"))
    assert {r.store_id for r in one["order_lines"].select("store_id").distinct().collect()} == {"st000-00001"}


def test_orders_without_prices_use_the_batch_catalogue(spark):
    # Made-up upload batch: an orders file without a price column and a products file.
    rows = [("uploads/s7/2025-01-02_orders_1.csv", 1, "order_id,customer_id,product_id,quantity,order_date,status"),
            ("uploads/s7/2025-01-02_orders_1.csv", 2, "1,5,10,2,2025-01-01,completed"),
            ("uploads/s7/2025-01-02_orders_1.csv", 3, "2,5,11,1,2025-01-01,completed"),
            ("uploads/s7/2025-01-03_orders_2.csv", 1, "order_id,customer_id,product_id,quantity,order_date,status,Price"),
            ("uploads/s7/2025-01-03_orders_2.csv", 2, "3,5,10,2,2025-01-01,completed,4.00"),
            ("uploads/s7/2025-01-02_products_1.csv", 1, "product_id,product_name,selling_price"),
            ("uploads/s7/2025-01-02_products_1.csv", 2, "10,Lamp,12.50")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    aliases = spark.createDataFrame(
        [(c, t, c) for t, cols in (("orders", ("order_id", "customer_id", "product_id", "quantity", "order_date",
                                                "status", "total_price")),
                                   ("products", ("product_id", "product_name", "selling_price"))) for c in cols],
        "alias string, table_name string, column_name string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = {r.file_path: r for r in ingest.ingest_uploads(lines, aliases, out).collect()}
    assert all(m.success for m in manifest.values())
    got = {r.order_id: r.total_price for r in spark.read.parquet(f"{out}/order_lines").collect()}
    assert float(got[1]) == 25.0 and got[2] is None
    assert float(got[3]) == 8.0  # the file's own unit price
