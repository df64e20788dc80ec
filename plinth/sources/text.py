"""Line-oriented text sources: the article dump and word lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

PAGE_OPEN = "<page><title>"     # a page line starts with this
TITLE_CLOSE = "</title><text>"  # and separates title from text with this
PAGE_CLOSE = "</text></page>"   # and ends with this


def is_page(line: Column) -> Column:
    return (line.startswith(PAGE_OPEN) & line.endswith(PAGE_CLOSE)
            & line.contains(TITLE_CLOSE))


def parse_pages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split page lines into ``title`` and ``text``; other lines are dropped.

    The title runs to the first title/text separator, the text to the final
    closing tags.  Other columns (such as a line number) pass through.
    """
    line = F.col(line_col)
    sep = F.instr(line, TITLE_CLOSE)
    title_start = len(PAGE_OPEN) + 1
    text_start = sep + F.lit(len(TITLE_CLOSE))
    text_len = F.length(line) - F.lit(len(PAGE_CLOSE)) - text_start + F.lit(1)
    keep = [c for c in lines.columns if c != line_col]
    return lines.where(is_page(line)).select(
        *keep,
        F.substring(line, F.lit(title_start), sep - F.lit(title_start)).alias("title"),
        F.substring(line, text_start, text_len).alias("text"))


def non_pages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are not pages, set aside for inspection."""
    line = F.col(line_col)
    return lines.where(~is_page(line) | line.isNull())


def read_tagged_pages(spark: SparkSession, path: str) -> DataFrame:
    """A one-page-per-line dump file (or folder) as ``title, text`` rows."""
    return parse_pages(spark.read.text(path).withColumnRenamed("value", "line"))


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word list, one word per line, as a ``word`` column."""
    return spark.read.text(path).select(F.col("value").alias("word"))
