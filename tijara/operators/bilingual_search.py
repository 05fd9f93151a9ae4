"""Knowledge sections that answer a question in either language.

Words of both languages have vectors in one space, where words of one theme
point the same way.  A text is the sum of its words' vectors, so an Arabic
question lies near English sections on its subject.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijara.operators.retrieval import SECTION_METADATA_SQL, SIMILARITY_THRESHOLD, TOKEN_PATTERN, TOP_K, text_tags
from tijara.operators.vector_search import nearest_vectors

PLACES = 6
_COMMENT = r"(?s)<!--.*?-->"


def text_vectors(texts: DataFrame, key: list[str], text: Column, term_vectors: DataFrame) -> DataFrame:
    """Unit ``vector`` of every text that has a known word; words count as often as they occur.

    A term listed twice has the vector of its smallest ``term_id``.
    """
    words = texts.select(*key, F.explode(F.split(F.lower(text), TOKEN_PATTERN)).alias("term")).where("term <> ''")
    known = term_vectors.groupBy("term").agg(F.min_by("vector", "term_id").alias("vector"))
    size = known.select(F.max(F.size("vector"))).first()[0] or 0
    counted = words.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n")).join(known, "term")
    sums = counted.groupBy(*key).agg(*[F.sum(F.col("n") * F.get("vector", F.lit(i))).alias(f"_{i}") for i in range(size)])
    whole = sums.select(*key, F.array(*[F.col(f"_{i}") for i in range(size)]).cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return (whole.withColumn("length", length).where("length > 0")
            .select(*key, F.transform("vector", lambda x: x / F.col("length")).alias("vector")))


def knowledge_sections(knowledge: DataFrame) -> DataFrame:
    """(doc_id, section_no, lang, section) of every ``## `` section; the text before the first is section 0."""
    sections = F.split(F.concat(F.lit("\n"), F.col("text")), r"\n(?=## )", -1)
    return knowledge.select("doc_id", "lang", F.posexplode(sections).alias("section_no", "section"))


def _cosine(square: np.ndarray) -> np.ndarray:
    """Cosine of unit vectors from their squared distance."""
    return np.round(1 - square / 2, PLACES)


def cross_language_search(knowledge: DataFrame, questions: DataFrame, term_vectors: DataFrame, k: int = TOP_K,
                          least: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """In every language, the up to ``k`` sections most similar to each question.

    A repeated question id counts once, with its largest text.  Comments do not
    belong to a section's text.  Texts without a known word match nothing.
    """
    sections = knowledge_sections(knowledge)
    key = ["doc_id", "section_no"]
    items = text_vectors(sections, [*key, "lang"], F.regexp_replace("section", _COMMENT, ""), term_vectors)
    asked = questions.groupBy("question_id").agg(F.max("question").alias("question"))
    queries = text_vectors(asked, ["question_id"], F.col("question"), term_vectors)
    found = nearest_vectors(items, queries, key, "question_id", k, _cosine, least, math.sqrt(2 - 2 * least), within="lang")
    tags = sections.select(*key, *text_tags(F.col("section")))
    return (found.join(tags, key)
            .select("question_id", "lang", "rank", "doc_id", F.col("section_no").cast("int"), "category", "similarity"))


_VECTORS = """
known AS (SELECT term, arg_min(vector, term_id) AS vector FROM term_vectors GROUP BY term),
parts AS (SELECT id, no, lang, term, count(*) AS n FROM (
    SELECT id, no, lang, unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{N}]+')) AS term FROM texts) GROUP BY ALL),
entries AS (SELECT id, no, lang, n, unnest(vector) AS x, unnest(range(len(vector))) AS i FROM parts JOIN known USING (term)),
sums AS (SELECT id, no, lang, i, sum(n * x) AS x FROM entries GROUP BY ALL),
vectors AS (SELECT id, no, lang, list(x ORDER BY i) AS v FROM sums GROUP BY ALL HAVING sum(x * x) > 0)"""

CROSS_LANGUAGE_SEARCH_SQL = f"""
WITH s AS (SELECT doc_id, lang, unnest(p) AS section, unnest(range(len(p))) AS section_no
           FROM (SELECT doc_id, lang, string_split(chr(10) || text, chr(10) || '## ') AS p FROM knowledge)),
texts AS (SELECT doc_id AS id, section_no AS no, lang, regexp_replace(section, '(?s)<!--.*?-->', '', 'g') AS text FROM s
          UNION ALL SELECT question_id, -1, NULL, max(question) FROM questions GROUP BY question_id),
{_VECTORS},
pairs AS (SELECT q.id AS question_id, d.lang, d.id AS doc_id, d.no AS section_no,
                 round(list_cosine_similarity(q.v, d.v), 6) AS similarity
          FROM vectors q JOIN vectors d ON q.no = -1 AND d.no >= 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY question_id, lang ORDER BY similarity DESC, doc_id, section_no) AS rank
           FROM pairs WHERE similarity >= 0.75)
SELECT question_id, r.lang, CAST(rank AS INTEGER) AS rank, doc_id, CAST(section_no AS INTEGER) AS section_no, m.category, similarity
FROM ranked r JOIN ({SECTION_METADATA_SQL}) m USING (doc_id, section_no) WHERE rank <= 3
"""
