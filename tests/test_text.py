"""Message tags, recent turns, knowledge sections, chunking and similarity search."""

from __future__ import annotations

import numpy as np
import pytest
from tijara.operators import bilingual_search, text


# Made-up shopper messages for the test, each with its flags and topic.
INTENTS = [
    ("Write a reminder for the abandoned carts", "action", "carts"), ("اقترح خصما لكبار العملاء", "action", "customers"),
    ("What is a normal cancellation rate?", "benchmark", "cancellations"), ("ما هو الطبيعي في المخزون؟", "benchmark", "stock"),
    ("List the names of my VIP customers", "names", "customers"), ("Which customers are about to churn?", None, "churn"),
    ("How did the Instagram campaign do?", None, "campaigns"), ("Which category sells best?", None, "categories"),
    ("Show my top products", None, "products"), ("How much revenue did we make?", None, "sales"), ("hello", None, None),
]


def test_intent_flags(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(INTENTS)], "id long, text string")
    got = {r.id: r for r in text.intent_tags(df).collect()}
    for i, (message, flag, topic) in enumerate(INTENTS):
        flags = {"action": got[i].needs_action, "benchmark": got[i].needs_rag, "names": got[i].needs_vip_names}
        assert [k for k, v in flags.items() if v] == ([flag] if flag else []), message
        assert got[i].topic == topic, message


def test_an_arabic_question_finds_an_english_section(spark):
    # Made-up words of two themes, and one that means nothing.
    words = [(1, "refund", "en", [1.0, 0.1]), (2, "\u0627\u0633\u062a\u0631\u062f\u0627\u062f", "ar", [0.9, 0.0]),
             (3, "parcel", "en", [-0.1, 1.0]), (4, "the", "en", [0.0, 0.0]), (9, "refund", "ar", [-5.0, 1.0])]
    terms = spark.createDataFrame(words, "term_id long, term string, lang string, vector array<double>")
    doc = "## Parcel\nThe parcel\n## Money\n<!-- category: returns | source: parcel parcel -->\nRefund, refund!"
    knowledge = spark.createDataFrame([(1, doc, "en"), (2, "the", "en")], "doc_id long, text string, lang string")
    questions = spark.createDataFrame([(7, " \u0627\u0633\u062a\u0631\u062f\u0627\u062f?"), (8, "the")], "question_id long, question string")
    found = [tuple(r) for r in bilingual_search.cross_language_search(knowledge, questions, terms).collect()]
    assert [r[:6] for r in found] == [(7, "en", 1, 1, 2, "returns")]
