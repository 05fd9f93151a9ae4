"""Versioned store tables, merged uploads, suggested columns and recommendations on the given tables and made-up rows."""

from __future__ import annotations

import re
import tempfile

import pytest

from tests.compare import assert_matches_sql
from tijara.operators import baskets
from tijara.plans import action_jobs, upload_history
from tijara.sources import header_suggestions, versions

UPLOAD = "file_path string, line_no long, line string"
ALIASES = "alias string, table_name string, column_name string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recommendations_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(action_jobs.recommend_products(spark, path), path, baskets.RECOMMEND_PRODUCTS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_rows_are_the_latest(spark, request, folder):
    rows = upload_history.merge_uploads(spark, request.getfixturevalue(folder)).collect()
    assert len({(r.file_path, r.line_no) for r in rows}) == len(rows) > 0
    best = {}
    for r in rows:
        if r.id is not None:
            key = (r.store_id, r.table_name, r.id)
            best[key] = max(best.get(key, ("", 0)), (r.file_path, r.line_no))
    for r in rows:
        kept = best.get((r.store_id, r.table_name, r.id), (None, None))
        assert (r.kept_file, r.kept_line) == kept
        assert r.outcome == ("rejected" if r.id is None else "stored" if kept == (r.file_path, r.line_no) else "replaced")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_count_up(spark, request, folder):
    rows = upload_history.versioned_store_tables(spark, request.getfixturevalue(folder)).collect()
    tables = {}
    for r in sorted(rows, key=lambda r: r.file_path):
        tables.setdefault((r.store_id, r.table_name), []).append(r)
    for files in tables.values():
        assert [r.version for r in files] == list(range(1, len(files) + 1))
        assert [r.is_current for r in files] == [False] * (len(files) - 1) + [True]


def test_readers_see_whole_versions(spark):
    # Made-up customers: a second upload replaces the first, a third has no valid line.
    warehouse = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/w"
    files = lambda *names: spark.createDataFrame([(n, "s", "customers") for n in names], "file_path string, store_id string, table_name string")
    rows = lambda name, ids: spark.createDataFrame([(name, i, "s", i, "x") for i in ids],
                                                   "file_path string, line_no long, store_id string, customer_id long, customer_name string")
    ids = lambda chosen=None: sorted(r.customer_id for r in versions.read_versions(spark, warehouse, "customers", chosen).collect())
    assert ids() == []
    versions.save_versions(files("a", "b"), {"customers": rows("a", [1, 2]).union(rows("b", [2, 3, 4]))}, warehouse)
    assert ids() == [2, 3, 4]
    rows("c", [9]).drop("file_path").write.partitionBy("store_id").parquet(f"{warehouse}/customers/run=broken")  # a run that never committed
    assert ids() == [2, 3, 4]
    new = versions.save_versions(files("c"), {"customers": rows("c", [])}, warehouse)
    assert [(r.version, r.row_count) for r in new.collect()] == [(3, 0)]
    assert ids() == []
    assert ids(spark.createDataFrame([("s", 1)], "store_id string, version int")) == [1, 2]


def _pairs(text: str) -> set[str]:
    plain = f" {re.sub('[^a-z0-9]+', ' ', text.lower()).strip()} "
    return {plain[i:i + 2] for i in range(len(plain) - 1)}


def test_misspelt_headers_find_free_columns(spark):
    # Made-up upload: two headers want customer_id, the closer one gets it.
    aliases = [("customer id", "orders", "customer_id"), ("product id", "orders", "product_id"), ("qty", "orders", "quantity"),
               ("quantity", "orders", "quantity"), ("status", "orders", "status")]
    header = "Status,costumer,costumer_ID,Produkt-id,zzz,quantiti"
    lines = spark.createDataFrame([("uploads/s/1_orders_1.csv", 1, header)], UPLOAD)
    got = {r.header: (r.column_name, r.score) for r in
           header_suggestions.suggest_columns(lines, spark.createDataFrame(aliases, ALIASES)).collect()}
    score = lambda a, b: round(2 * len(_pairs(a) & _pairs(b)) / (len(_pairs(a)) + len(_pairs(b))), 3)
    assert got == {"costumer": (None, None), "zzz": (None, None), "costumer_ID": ("customer_id", score("costumer_ID", "customer id")),
                   "Produkt-id": ("product_id", score("Produkt-id", "product id")), "quantiti": ("quantity", score("quantiti", "quantity"))}
