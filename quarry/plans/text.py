"""Text jobs over ``text_lines``: prose files, one row per line.

Words are the non-empty pieces of a line split on every single space; case,
punctuation, tabs and non-ASCII letters stay inside the words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.operators.aggregates import count_rows
from quarry.operators.search import inverted_index, mentions_in_context
from quarry.operators.profile import cache_reuse
from quarry.plans.common import output_path
from quarry.session import load
from quarry.sources.files import scan_text_glob, scan_text_lines
from quarry.sources.sinks import sink_text_gzip, tuple_text

# The product keyword searched for in the text files.
KEYWORD = "Quarkbase"
# English stop words removed before ranking words (matched exactly, case-sensitive).
STOP_WORDS = ["a", "the", "an", "as", "with", "this", "these", "is", "are", "in", "for", "to",
              "and", "of"]
# Words dropped by the blocklisted word count (matched exactly, case-sensitive).
BLOCKLIST = ["quarkbase", "the", "and", "of"]


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "text_lines")


_WORDS_SQL = "list_filter(string_split(value, ' '), lambda w: w <> '')"


def keyword_line_counts(spark: SparkSession, root: str, keyword: str = KEYWORD) -> DataFrame:
    """All lines, lines with the keyword, without it, and with it in any case -- one scan."""
    return ops.count_keyword_lines(text_lines(spark, root).select("value"), keyword)


KEYWORD_LINE_COUNTS_SQL = """
SELECT COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE contains(value, 'Quarkbase')) AS with_keyword,
       COUNT(*) FILTER (WHERE NOT contains(value, 'Quarkbase')) AS without_keyword,
       COUNT(*) FILTER (WHERE contains(lower(value), 'quarkbase')) AS with_keyword_any_case
FROM text_lines
"""


def keyword_lines(spark: SparkSession, root: str, keyword: str = KEYWORD) -> DataFrame:
    """The lines that mention the keyword as a case-sensitive substring, with their place."""
    lines = text_lines(spark, root).select("line_id", "file_name", "line_no", "value")
    return ops.filter_contains(lines, "value", keyword)


KEYWORD_LINES_SQL = """
SELECT line_id, file_name, line_no, value FROM text_lines WHERE contains(value, 'Quarkbase')
"""


def text_size_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, words and characters (code points) over all files."""
    return ops.text_size(text_lines(spark, root).select("value"))


TEXT_SIZE_TOTALS_SQL = f"""
SELECT COUNT(*) AS n_lines, CAST(COALESCE(SUM(len({_WORDS_SQL})), 0) AS BIGINT) AS n_words,
       CAST(COALESCE(SUM(length(value)), 0) AS BIGINT) AS n_chars
FROM text_lines
"""


def keyword_tokens(spark: SparkSession, root: str, keyword: str = KEYWORD.lower()) -> DataFrame:
    """Every word containing the keyword in any case, kept stored for later counts."""
    tokens = ops.filter_tokens(text_lines(spark, root), keyword, keep=["line_id", "file_name"])
    return cache_reuse(tokens.select("line_id", "file_name", "word"))


KEYWORD_TOKENS_SQL = f"""
SELECT line_id, file_name, word FROM (
  SELECT line_id, file_name, unnest({_WORDS_SQL}) AS word FROM text_lines)
WHERE contains(lower(word), 'quarkbase')
"""


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return ops.word_count(text_lines(spark, root).select("value"))


WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS n FROM (SELECT unnest({_WORDS_SQL}) AS word FROM text_lines) GROUP BY word
"""


def word_count_blocklist(spark: SparkSession, root: str,
                         blocklist: list[str] | None = None) -> DataFrame:
    """Word counts after dropping blocklisted words (exact, case-sensitive match)."""
    return ops.word_count_blocklist(text_lines(spark, root).select("value"),
                                    blocklist or BLOCKLIST)


WORD_COUNT_BLOCKLIST_SQL = f"""
SELECT word, COUNT(*) AS n FROM (SELECT unnest({_WORDS_SQL}) AS word FROM text_lines)
WHERE word NOT IN ('quarkbase', 'the', 'and', 'of') GROUP BY word
"""


def ranked_word_count(spark: SparkSession, root: str, out_path: str | None = None,
                      stop_words: list[str] | None = None) -> DataFrame:
    """Words ranked by frequency without stop words, written gzip-compressed in rank order.

    Each line of the output is ``(word,n)``; the result is the ranking read back
    from the compressed files.
    """
    out_path = out_path or output_path(spark, "ranked_words")
    ranked = ops.rank_words(text_lines(spark, root).select("value"), stop_words or STOP_WORDS)
    sink_text_gzip(ranked, out_path, line=tuple_text("word", "n"))
    back = spark.read.option("lineSep", "\n").text(out_path)
    pattern = r"(?s)\A\((.*),([0-9]+)\)\z"
    return back.select(F.regexp_extract("value", pattern, 1).alias("word"),
                       F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"))


RANKED_WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS n FROM (
  SELECT unnest(list_filter(string_split(
           regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' '), lambda w: w <> '')) AS word
  FROM text_lines)
WHERE word NOT IN ('a', 'the', 'an', 'as', 'with', 'this', 'these', 'is', 'are', 'in', 'for',
                   'to', 'and', 'of')
GROUP BY word ORDER BY n DESC, word
"""


def top_word_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent word of each file, ties to the smallest word."""
    return ops.top_word_per_source(text_lines(spark, root).select("file_name", "value"),
                                   "file_name")


TOP_WORD_PER_FILE_SQL = f"""
WITH c AS (SELECT file_name, word, COUNT(*) AS n
           FROM (SELECT file_name, unnest({_WORDS_SQL}) AS word FROM text_lines)
           GROUP BY file_name, word)
SELECT file_name, arg_min(word, (-n, word)) AS word, max(n) AS n FROM c GROUP BY file_name
"""


def word_file_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word: files containing it and total occurrences."""
    return ops.word_file_frequency(text_lines(spark, root).select("file_name", "value"),
                                   "file_name")


WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, COUNT(DISTINCT file_name) AS n_files, COUNT(*) AS n
FROM (SELECT file_name, unnest({_WORDS_SQL}) AS word FROM text_lines) GROUP BY word
"""


def distinct_words_estimate(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct words per top-level folder (relative std. error ``rsd``)."""
    lines = text_lines(spark, root).select("file_name", "value")
    folder = F.substring_index(F.col("file_name"), "/", 1)
    return ops.distinct_words_estimate(lines, folder, rsd=rsd, group_name="folder")


def top_words_per_folder(spark: SparkSession, root: str, k: int = 10,
                         stop_words: list[str] | None = None) -> DataFrame:
    """The ``k`` most frequent words of each top-level folder, without stop words."""
    lines = text_lines(spark, root).select("file_name", "value")
    folder = F.substring_index(F.col("file_name"), "/", 1)
    return ops.top_words_per_group(lines, folder, k, stop_words or STOP_WORDS, group_name="folder")


TOP_WORDS_PER_FOLDER_SQL = """
WITH w AS (
  SELECT split_part(file_name, '/', 1) AS folder,
         unnest(list_filter(string_split(
           regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '), lambda x: x <> '')) AS word
  FROM text_lines),
c AS (SELECT folder, word, COUNT(*) AS n FROM w
      WHERE word NOT IN ('a', 'the', 'an', 'as', 'with', 'this', 'these', 'is', 'are', 'in', 'for',
                         'to', 'and', 'of')
      GROUP BY folder, word),
r AS (SELECT folder, CAST(ROW_NUMBER() OVER (PARTITION BY folder ORDER BY n DESC, word) AS INTEGER)
             AS rank, word, n FROM c)
SELECT folder, rank, word, n FROM r WHERE rank <= 10
"""


def count_text_lines(spark: SparkSession, root_folder: str) -> DataFrame:
    """The number of lines in all text files under ``root_folder``; no text leaves the tasks."""
    return count_rows(scan_text_lines(spark, root_folder))


def read_text_folder(spark: SparkSession, root_folder: str) -> DataFrame:
    """Every line of every file under ``root_folder`` with the file's relative path."""
    return scan_text_glob(spark, root_folder)


# --- search ---------------------------------------------------------------------------------

def text_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Per word: the number of files that hold it, and these files with its occurrences, best match first.

    Words are runs of letters and digits in lower case, so that case and punctuation don't matter.
    """
    return inverted_index(text_lines(spark, root), "file_name", "value").select("word", "n_files", "files")


TEXT_SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT file_name, lower(UNNEST(regexp_extract_all(value, '[\p{L}\p{N}]+'))) AS word FROM text_lines),
n AS (SELECT word, file_name, COUNT(*) AS n FROM w GROUP BY ALL)
SELECT word, COUNT(*) AS n_files,
       string_agg(file_name || ':' || n, ' ' ORDER BY n DESC, encode(file_name)) AS files
FROM n GROUP BY word
"""


def keyword_in_context(spark: SparkSession, root: str, keyword: str = KEYWORD.lower(), around: int = 5) -> DataFrame:
    """Every mention of the keyword, in any case, with the five words before and after it in its file."""
    return mentions_in_context(text_lines(spark, root), keyword, "file_name", "line_no", "line_id", "value", around)


KEYWORD_IN_CONTEXT_SQL = r"""
WITH lines AS (
  SELECT *, list_filter(string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                        lambda w: w <> '') AS words
  FROM text_lines),
w AS (SELECT line_id, file_name, line_no, UNNEST(words) AS word, generate_subscripts(words, 1) AS word_no FROM lines),
c AS (
  SELECT *, string_agg(word, ' ') OVER (f ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS before,
         string_agg(word, ' ') OVER (f ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS after
  FROM w WINDOW f AS (PARTITION BY file_name ORDER BY line_no, line_id, word_no))
SELECT line_id, CAST(word_no AS INTEGER) AS word_no, file_name, COALESCE(before, '') AS before, word,
       COALESCE(after, '') AS after
FROM c WHERE contains(lower(word), 'quarkbase')
"""
