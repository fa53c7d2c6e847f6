"""Corpus table schemas, and the text sanitization and word splitting shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName, as_column
from closecall.sources.inputs import input_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def sanitize_text(text_col: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text_col), F.lit("")))


def split_words(text_col: ColumnOrName) -> Column:
    """Return the words of the text in order, or an empty array for null."""
    return F.regexp_extract_all(
        F.coalesce(as_column(text_col), F.lit("")), F.lit(WORD_PATTERN), 0
    )


def word_count(text_col: ColumnOrName) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.size(split_words(text_col)).cast("long")
