"""Shared helpers and edge-case data for the corpus tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from closecall.llm.corpus import TABLE_SCHEMAS
from closecall.sources.inputs import input_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "word",
    "word",
    "  two  spaces   before, and after  ",
    "It's 3.14159, isn't it?!\n\n\nThey'll   say 'RE' ... x^2 ^ y",
    "<s>special</s> <unk> <0x41> <|endoftext|><|startoftext|> strings.",
    "Größe İstanbul ΟΔΟΣ ﬁn e\u0301 \u0301x 日本語のテキスト 🙂🙂 \U0001fae8 \U000e0041 ▁marked▁▁",
    "no\u00a0break\u2003em \u2028line\x85next \x1c\x00nul\ufeff\ufffd \u00a0 x",
    "a" * 30_000,
    " " * 5_000 + "x",
    "many short words, over and over.\n" * 8_000,
]


def generate_words(seed, n_words):
    """Generate seeded random words. Different seeds are unlikely to produce the same sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]


def make_documents(spark, texts, ids=None, lang="en", source="web"):
    """Build a documents DataFrame. ``lang`` and ``source`` each take a single value or a list with one per row."""
    columns = [
        value if isinstance(value, list) else [value] * len(texts)
        for value in (lang, source, None)
    ]
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, *columns))
    return spark.createDataFrame(rows, TABLE_SCHEMAS["documents"]).coalesce(3)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS["labels"]).coalesce(1)


def with_conflicting_columns(df, *names):
    """Add string columns to ``df`` whose names collide with an operator's output or temporary columns."""
    return df.withColumns(
        dict.fromkeys((*names, "_record", "_row", "_key0", "odd.name"), F.lit("clash"))
    )


def read_input_rows(data_dir, table_name):
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def run_corpus_sql(sql, data_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM read_parquet(?)",
            [input_path(data_dir, table_name)],
        )
    return connection.sql(sql).fetchall()
