"""Text helpers and the store-customer cleaning against plain Python versions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tijara.functions.common import strip_text, title_case
from tijara.operators import cleaning


def py_title(text: str) -> str:
    """Upper-case a character at the start or after a non-letter, lower-case the rest."""
    out, prev_letter = [], False
    for ch in text:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def py_strip(text: str) -> str:
    return re.sub(r"^[\s\ufeff]+|[\s\ufeff]+$", "", text)


def test_title_case_and_strip(spark):
    # Made-up city spellings, including Arabic, digits and punctuation.
    samples = ["AL-KHOBAR", " riyadh ", "\tjeddah\n", "new  YORK", "o'neil", "3rd street", "الرياض", "", "\ufeffdammam"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r.t for r in df.select(title_case(strip_text(F.col("v"))).alias("t")).collect()]
    assert got == [py_title(py_strip(s)) for s in samples]
    assert got[0] == "Al-Khobar" and got[1] == "Riyadh" and got[6] == "الرياض" and got[7] == ""


def test_clean_store_customers_matches_python(spark, odd):
    raw = spark.read.parquet(f"{odd}/customers.parquet")
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    got = sorted(((r.customer_id, r.store_id, r.customer_name, r.city)
                  for r in cleaning.clean_store_customers(raw).collect()), key=key)
    want = sorted(((r.customer_id, r.store_id, None if r.customer_name is None else py_strip(r.customer_name),
                   "Unknown" if r.city is None else py_title(py_strip(r.city)))
                   for r in raw.collect()), key=key)
    assert got == want
