"""Action and basket operators against SQL statements, plus reply parsing cases."""

from __future__ import annotations

import json

import pytest
from tijara.operators import baskets
from tijara.plans import action_jobs


def test_export_payloads_are_json(spark, sf001):
    df = action_jobs.export_action_payloads(spark, sf001)
    rows = df.collect()
    assert rows and len({r.action_key for r in rows}) == len(rows)
    for r in rows[:50]:
        doc = json.loads(r.payload)
        assert doc["store_id"] == r.store_id
        assert r.action_key.startswith(r.kind + ":" + r.store_id)


def test_payload_and_alert_tables_are_written(spark, sf001):
    import os

    from tijara.plans import store_jobs
    from tijara.sources import sinks

    root = sinks.output_root(spark)
    payloads = action_jobs.export_action_payloads(spark, sf001)
    stores = {r.store_id for r in payloads.select("store_id").distinct().collect()}

    def newest_run(job: str) -> str:
        """The folder that the job's last run has written."""
        folder = f"{root.replace('file:', '')}/{job}"
        return max((f"{folder}/{d}" for d in os.listdir(folder)), key=os.path.getmtime)

    written = {d.split("=", 1)[1] for d in os.listdir(newest_run("action_payloads")) if d.startswith("store_id=")}
    assert written == stores
    alerts = store_jobs.restock_alerts(spark, sf001).collect()
    saved = spark.read.parquet(newest_run("actions/restock")).collect()
    assert sorted(r.store_id for r in alerts) == sorted(r.store_id for r in saved)
    assert {r.category for r in saved} == {"Inventory"}
