"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
preserve the columns of ``docs``; see each operator's docstring for edge cases. Each stage's output is
checkpointed as Parquet in the shared scratch directory and read by the next stage, so losing an executor never
recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe import encode_and_decode, load_tokenizer
from salesmart.llm.corpus import read_table, apply_preserving_columns
from salesmart.llm.line_dedup import dedup_lines
from salesmart.llm.mixing import mix_sources, repetition_rates
from salesmart.llm.quality import filter_quality, train_quality_model
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.sources.scratch import ScratchTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all if there are no labels."""
    return filter_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence. Drop documents emptied as a result."""
    return apply_preserving_columns(
        docs, ["lines_removed"], lambda df: dedup_lines(df, keep_emptied=False)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Output ids are not unique."""
    return apply_preserving_columns(
        docs, ["copy", "shuffle_key"], lambda df: mix_sources(df, repetition_rates(df))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag. Null text is treated as empty."""

    def add_token_columns(df: DataFrame) -> DataFrame:
        is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
        decoded_df = encode_and_decode(df, load_tokenizer())
        return decoded_df.withColumns(
            {"n_tokens": F.size("token_ids").cast("long"), "lossless": is_lossless}
        )

    return apply_preserving_columns(docs, ["decoded"], add_token_columns)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchTable(
            stage(spark, docs, sf_dir), name, supersedes=checkpoint
        )
        docs = checkpoint.rows
    return docs
