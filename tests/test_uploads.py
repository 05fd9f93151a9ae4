"""Upload parsing, classification, mapping and cleaning against SQL statements."""

from __future__ import annotations

import pytest
from tijara.plans import upload_jobs


def test_quality_report_counts(spark, sf001):
    rows = upload_jobs.quality_report(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.rows_removed == r.rows_before - r.rows_after >= 0
        assert r.duplicates_removed <= r.rows_before
