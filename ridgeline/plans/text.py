"""Text statistics over ``text_lines`` (file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions import text as tx
from ridgeline.session import read_table


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def word_frequencies(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Case-sensitive word counts; hot words are pre-counted on the map side."""
    return (df.select(F.explode(tx.words(F.col(line_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def token_length_average(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Tokens, their total length and the average, without exploding a single line.

    Per line the token count is the size of its split and the characters
    are its length minus the separating spaces, so the whole job is one
    scan and a global sum.
    """
    line = F.col(line_col)
    totals = df.agg(F.sum(tx.token_count(line)).alias("tokens"),
                    F.sum(tx.token_characters(line)).alias("characters"))
    return totals.select(F.coalesce("tokens", F.lit(0)).alias("tokens"),
                         F.coalesce("characters", F.lit(0)).alias("characters"),
                         tx.half_up_ratio(F.col("characters"), F.col("tokens")).alias("avg_length"))


def line_tokens(df: DataFrame) -> DataFrame:
    """One row per token with its position in the line and its length."""
    return (df.select("file_name", "line_no", F.posexplode(tx.space_tokens(F.col("line"))))
            .select("file_name", "line_no", (F.col("pos") + 1).alias("position"),
                    F.col("col").alias("token"), F.length("col").alias("length")))


def top_words(df: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words with their counts and rank.

    Counting is a single grouped aggregate with map-side combining, so the
    counts are exact (an error of zero is within any bound), and the top k
    are picked by a distributed top-k rather than a global sort.
    """
    counts = word_frequencies(df)
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select("word", F.col("count").alias("est_count"),
                      F.row_number().over(w).alias("rank"))


# ================================================================ jobs over a table folder

def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies over all lines."""
    return word_frequencies(lines(spark, base))


def avg_word_length(spark: SparkSession, base: str) -> DataFrame:
    """Average length of space-separated tokens over all lines."""
    return token_length_average(lines(spark, base))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Every space-separated token of every line, with its length."""
    return line_tokens(lines(spark, base))


def top_words_approx(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most frequent words."""
    return top_words(lines(spark, base), k)


# ================================================================ expected results as DuckDB SQL

WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
"""

AVG_WORD_LENGTH_SQL = """
WITH t AS (SELECT SUM(len(string_split(line, ' '))) AS tokens,
                  SUM(length(line) - (len(string_split(line, ' ')) - 1)) AS characters FROM text_lines)
SELECT CAST(tokens AS BIGINT) AS tokens, CAST(characters AS BIGINT) AS characters,
       FLOOR((characters * 200 + tokens) / (2 * tokens)) / 100.0 AS avg_length FROM t
"""

TOKENIZE_SQL = """
SELECT file_name, line_no, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position,
       unnest(parts) AS token, CAST(length(unnest(parts)) AS INTEGER) AS length
FROM (SELECT file_name, line_no, string_split(line, ' ') AS parts FROM text_lines)
"""

TOP_WORDS_APPROX_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, count AS est_count, CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM c ORDER BY count DESC, word LIMIT 100
"""
