"""Tags and slices of shopper questions and chat messages.

Language and intent tags are plain column expressions (``rlike`` and
substring tests on the lower-cased text), evaluated in one pass over whole
message tables; no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Any character of the Arabic block marks a text as Arabic.
ARABIC_CHARS = r"[\x{0600}-\x{06FF}]"

# What a shopkeeper says to have something prepared: a text, an offer, an order or a plan.
ACTION_WORDS = (r"\b(write|draft|prepare|send|remind|reorder|restock|recommend|suggest)", r"\bactions?\b", r"\bwhat should i do",
                "اكتب", "جهز", "ذكر عملا", "اقترح", "اطلب", "المقترحة", "ماذا أفعل")
# What asks how other shops fare or what is usual, which the knowledge base answers.
BENCHMARK_WORDS = (r"\b(normal|typical|usual|usually|healthy|standard|benchmarks?)\b", r"\ba good\b", r"\bother (shops|stores)\b",
                   r"\bon average\b", r"\bhow (deep|much stock|many carts)\b", "الطبيعي", "المعتاد", "المعدل", "المتاجر الأخرى")
# The best customers, and the words that ask for them by name.
BEST_CUSTOMERS = (r"\bvips?\b", "كبار العملاء")
NAMING_WORDS = (r"\bnam(e|es|ed)\b", r"\bwho\b", r"\blist\b", "أسماء", "من هم")
# Topics from the most specific to the broadest; the first one that is mentioned counts.
TOPIC_WORDS = (
    ("stock", (r"\b(re)?stock", r"\binventory", r"\breorder", "مخزون", "نفد")),
    ("carts", (r"\bcarts?\b", r"\bcheckout", "سلة", "السلات")),
    ("churn", (r"\bchurn", r"\binactive\b", r"\bcome back\b", "انقطاع", "فقدان")),
    ("campaigns", (r"\bcampaigns?\b", r"\b(ads?|adverts?|advertising)\b", r"\binstagram\b", "حملة", "الحملات", "إعلان")),
    ("cancellations", (r"\bcancel", r"\brefund", "إلغاء")),
    ("categories", (r"\bcategor", "الفئات", "فئة", "تصنيف")),
    ("products", (r"\bproducts?\b", r"\bitems?\b", "منتج")),
    ("customers", (r"\b(customers?|buyers?|shoppers?|vips?)\b", "العملاء", "عميل", "زبائن")),
    ("sales", (r"\b(revenue|sales|sold|earn|trend)\b", "إيراد", "مبيعات")),
)


def language_of(text: Column) -> Column:
    """'ar' when the text holds any Arabic-block character, else 'en'."""
    return F.when(F.coalesce(text.rlike(ARABIC_CHARS), F.lit(False)), "ar").otherwise("en")


def _mentions(lower_text: Column, words) -> Column:
    return F.coalesce(lower_text.rlike("|".join(words)), F.lit(False))


def texts(chat_messages: DataFrame, questions: DataFrame) -> DataFrame:
    """Messages and questions as one table of (source, id, turn, store_id, text)."""
    msgs = chat_messages.select(F.lit("message").alias("source"), F.col("conv_id").alias("id"), "turn",
                                "store_id", "text")
    qs = questions.select(F.lit("question").alias("source"), F.col("question_id").alias("id"),
                          F.lit(None).cast("bigint").alias("turn"), "store_id", F.col("question").alias("text"))
    return msgs.unionByName(qs)


def tag_message_language(chat_messages: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per message and per question with its language tag; repeats kept."""
    return texts(chat_messages, questions).select("source", "id", "turn", language_of(F.col("text")).alias("lang"))


def intent_tags(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add needs_action, needs_rag, needs_vip_names and topic to a table of texts.

    A text that asks for an action needs neither a benchmark nor names.
    """
    q = F.lower(F.col(text_col))
    action = _mentions(q, ACTION_WORDS)
    topic = F.coalesce(*[F.when(_mentions(q, words), F.lit(name)) for name, words in TOPIC_WORDS])
    return df.select("*", action.alias("needs_action"),
                     (~action & _mentions(q, BENCHMARK_WORDS)).alias("needs_rag"),
                     (~action & _mentions(q, BEST_CUSTOMERS) & _mentions(q, NAMING_WORDS)).alias("needs_vip_names"),
                     topic.alias("topic"))


def tag_message_intent(chat_messages: DataFrame, questions: DataFrame) -> DataFrame:
    """Intent flags and topic for every message and question."""
    tagged = intent_tags(texts(chat_messages, questions))
    return tagged.select("source", "id", "turn", "store_id", language_of(F.col("text")).alias("lang"),
                         "needs_action", "needs_rag", "needs_vip_names", "topic")


def recent_turns(chat_messages: DataFrame, n: int = 10) -> DataFrame:
    """Messages with the ``n`` largest turn values of each conversation; repeats kept."""
    w = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    return (chat_messages.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n)
            .select("conv_id", "turn", "role", "text", "sent_at", "store_id"))


TAG_MESSAGE_LANGUAGE_SQL = """
SELECT 'message' AS source, conv_id AS id, turn,
       CASE WHEN regexp_matches(text, '[\\x{0600}-\\x{06FF}]') THEN 'ar' ELSE 'en' END AS lang
FROM chat_messages
UNION ALL
SELECT 'question', question_id, CAST(NULL AS BIGINT),
       CASE WHEN regexp_matches(question, '[\\x{0600}-\\x{06FF}]') THEN 'ar' ELSE 'en' END
FROM questions
"""

RECENT_TURNS_SQL = """
SELECT conv_id, turn, role, text, sent_at, store_id FROM (
  SELECT *, dense_rank() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS r FROM chat_messages)
WHERE r <= 10
"""
