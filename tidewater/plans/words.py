"""Batch jobs over free-text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import java_split
from tidewater.operators import sketches
from tidewater.operators import words as word_ops
from tidewater.sinks import write_table, write_text
from tidewater.sources.tables import read_table, text_lines


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its line's ``seq`` and its position in the line."""
    return word_ops.tokenize(text_lines(spark, tables_dir))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return word_ops.word_counts(word_ops.tokenize(text_lines(spark, tables_dir), keep=()))


def write_word_counts(spark: SparkSession, tables_dir: str, table_path: str, text_path: str | None = None) -> None:
    """Write the counts as a table (replacing an earlier result) and optionally as
    ``(word,cnt)`` text lines."""
    counts = word_count_job(spark, tables_dir)
    write_table(counts, table_path)
    if text_path:
        write_text(spark.read.parquet(table_path), word_ops.word_count_line(), text_path)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each source file."""
    words = word_ops.tokenize(text_lines(spark, tables_dir), keep=("source_file",))
    return word_ops.word_counts(words, by=("source_file",))


def file_keywords(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """The words that set each file apart most: frequent in it, and found in few other files."""
    counts = word_count_by_file(spark, tables_dir)
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    total = read_table(spark, tables_dir, "text_lines").select(F.count_distinct("source_file")).scalar()
    scored = counts.join(spread, "word").withColumn("total", total).where("files < total")
    scored = scored.withColumn("score", F.col("cnt") * F.log(F.col("total") / F.col("files")))
    best = Window.partitionBy("source_file").orderBy(F.round("score", 6).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("source_file", "rank", "word", "cnt", "score")


def phrases(lines: DataFrame, most: int) -> DataFrame:
    """The ``most`` pairs of neighbouring words that occur together most beyond chance.

    A pair scores its count times the logarithm of how much more often it occurs than its words would
    meet by chance (its share of the log-likelihood ratio).
    """
    words = java_split(F.col("value"), word_ops.WORD_SEPARATOR)
    neighbours = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    pairs = lines.select(F.inline(neighbours)).where("first_word != '' and second_word != ''")
    counts = pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))
    left = counts.groupBy("first_word").agg(F.sum("cnt").alias("left"))
    right = counts.groupBy("second_word").agg(F.sum("cnt").alias("right"))
    total = left.select(F.sum("left")).scalar()
    chance = F.col("left").cast("double") * F.col("right")
    score = F.col("cnt") * F.log(F.col("cnt").cast("double") * total / chance)
    scored = counts.join(left, "first_word").join(right, "second_word").withColumn("score", score)
    order = [F.round("score", 6).desc(), F.col("first_word"), F.col("second_word")]
    best = scored.orderBy(*order).limit(most)  # the ranking below sees these rows only
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "cnt", "score")


def set_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thousand strongest set phrases of the text files."""
    return phrases(text_lines(spark, tables_dir), 1000)


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word occurrence with how often the word has occurred so far."""
    return word_ops.running_word_count(tokenize_words(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (0.8% standard error)."""
    words = word_ops.tokenize(text_lines(spark, tables_dir), keep=())
    return sketches.approx_distinct(words, "word", name="distinct_words")


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with at least 0.1% of all words, counts within 0.01% of all words."""
    words = word_ops.tokenize(text_lines(spark, tables_dir), keep=())
    return sketches.heavy_hitters(words, "word", threshold=0.001, error=0.0001)


# -- reference SQL (DuckDB) ------------------------------------------------------------------
# Words split at single spaces: trailing spaces removed first, an empty line is one empty
# word and an all-space line has none.

TEXT_WORDS_CTE = """
WITH tl AS (
  SELECT seq, source_file,
    CASE WHEN value = '' THEN ['']
         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS w
  FROM text_lines),
words AS (
  SELECT seq, source_file, unnest(w) AS word, (generate_subscripts(w, 1) - 1)::INTEGER AS pos FROM tl)
"""

TOKENIZE_WORDS_SQL = TEXT_WORDS_CTE + """
SELECT seq, pos, word FROM words"""

WORD_COUNT_SQL = TEXT_WORDS_CTE + """
SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word"""

WORD_COUNT_BY_FILE_SQL = TEXT_WORDS_CTE + """
SELECT source_file, word, count(*)::BIGINT AS cnt FROM words GROUP BY source_file, word"""

FILE_KEYWORDS_SQL = TEXT_WORDS_CTE + """,
counts AS (SELECT source_file, word, count(*)::BIGINT AS cnt FROM words GROUP BY source_file, word),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
scored AS (
  SELECT source_file, word, cnt, cnt * ln(total / files) AS score
  FROM counts JOIN spread USING (word), (SELECT count(DISTINCT source_file) AS total FROM text_lines)
  WHERE files < total)
SELECT source_file, rank, word, cnt, score FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY round(score, 6) DESC, word)::INTEGER AS rank FROM scored)
WHERE rank <= 10"""

SET_PHRASES_SQL = TEXT_WORDS_CTE + """,
pairs AS (
  SELECT a.word AS first_word, b.word AS second_word, count(*)::BIGINT AS cnt
  FROM words a JOIN words b ON a.seq = b.seq AND b.pos = a.pos + 1
  WHERE a.word != '' AND b.word != '' GROUP BY a.word, b.word),
scored AS (
  SELECT first_word, second_word, cnt, cnt * ln(cnt::DOUBLE * sum(cnt) OVER ()
    / (sum(cnt) OVER (PARTITION BY first_word)::DOUBLE * sum(cnt) OVER (PARTITION BY second_word))) AS score
  FROM pairs)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, first_word, second_word)::INTEGER AS rank, *
FROM scored ORDER BY rank LIMIT 1000"""

RUNNING_WORD_COUNT_SQL = TEXT_WORDS_CTE + """
SELECT seq, pos, word, count(*) OVER (
  PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM words"""
