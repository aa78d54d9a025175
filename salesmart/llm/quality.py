"""Document quality classifier: boosted trees trained only on text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from salesmart.llm.batches import map_text_bytes, split_batches
from salesmart.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from salesmart.llm.corpus import read_table, utf8_bytes
from salesmart.llm.text_statistics import STATISTICS, describe

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
DEFAULT_QUALITY_THRESHOLD = 0.3


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train a classifier on the binary ``quality`` labels of the ``docs`` that are not :func:`held_out`.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds both the label broadcast and
    training memory. Rows with a null id or label are ignored, and duplicate rows count once. With no training
    examples, the model scores every text 0.5.
    """
    train_labels = (
        labels.filter(F.col("quality").isin(0, 1) & ~held_out())
        .select("doc_id", "quality")
        .distinct()
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sampled_labels = (
        train_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_order)
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features_df = labelled.select(
        "doc_id",
        "quality",
        map_text_bytes(describe, ArrayType(FloatType())).alias("statistics"),
    )
    examples = (
        features_df.distinct()
        .orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_trees(features, examples["quality"].to_numpy(), config)


def quality_score(model: BoostedTrees) -> Column:
    """Return the probability that the full ``text`` is of good quality. Null text is scored as empty text."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(
                model.predict(np.array([describe(data) for data in texts.to_pylist()]))
            )

    return score(utf8_bytes())


def classify_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0) to ``docs``.

    Every row is scored regardless of its id, and identical texts get the same score. Empty input returns no rows.
    """
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`classify_quality` predicts 1."""
    return docs.filter(quality_score(model) >= threshold)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model without the holdout labels, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return classify_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
