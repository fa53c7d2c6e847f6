"""Pipeline that turns raw documents into a tokenized training mix.

The stages filter out toxic and low-quality documents, remove near duplicates, resample the sources
to their target weights, and tokenize the result. Each stage reads the full output of the previous one.

Every stage except the last passes rows through unmodified, including any extra columns. Texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.llm.byte_bpe import encode_texts
from closecall.llm.corpus import read_table
from closecall.llm.frames import materialize
from closecall.llm.jaccard_join import drop_near_duplicates
from closecall.llm.mixing import mix_documents
from closecall.llm.quality_rules import drop_low_quality
from closecall.llm.queries import (
    BYTE_RANKS,
    MIX_OPTIONS,
    tokenizer_path,
    training_labels,
)
from closecall.llm.toxicity import drop_toxic, learn_insults


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity grammar.

    The filter depends only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_toxic(docs, learn_insults(docs, training_labels(spark, sf_dir)))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the certified thresholds for their language.

    Null and empty texts are dropped as too short. Null languages form their own group. Duplicate rows get the same result.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    One row is kept per id. Rows with a null id or no words are never treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, returning each document zero, one or two times.

    Null sources form their own group, and null text counts as zero words. Duplicate rows are sampled together.
    """
    return mix_documents(docs, **MIX_OPTIONS)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as byte-level BPE token ids. Null or empty text yields no tokens."""
    encoded = encode_texts(docs, tokenizer_path(BYTE_RANKS))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
