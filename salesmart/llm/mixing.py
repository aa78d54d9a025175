"""Mix sources to target weights using Poisson resampling.

Each source is assigned the repetition rate needed to reach its weight. Each document's copy count is then drawn
from a Poisson distribution with that mean. Sampling applies the inverse CDF to a hash of the document, so reruns
and task retries after executor loss produce the same mixture.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.corpus import (
    document_key,
    read_table,
    unique_column_name,
    utf8_bytes,
)
from salesmart.operators.parallelism import get_shuffle_partitions
from salesmart.sources.scratch import ScratchTable, materialize

# Beyond this many standard deviations from the mean, the tail probability is negligible at double precision.
_TAIL_DEVIATIONS = 10


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``documents`` count, ``size``, target ``weight`` and mean repetition ``rate`` per ``source``.

    Weights are fractions of the mixture's size, which is ``epochs`` times that of ``docs``. A document's size is its
    UTF-8 byte length plus one for a terminator, so null and empty texts also count. A null source is its own group.

    ``weights`` are normalized to sum to 1 over the sources present, and sources without a weight are excluded from
    the mixture. Default weights are proportional to ``size ** (1 / temperature)``, which upsamples small sources.
    """
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    raw_weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    stats = docs.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum(F.length(utf8_bytes()) + 1).alias("size")
    )
    with ScratchTable(stats.withColumn("wish", raw_weight), "source_sizes") as sources:
        total_weight, total_bytes = sources.agg(F.sum("wish"), F.sum("size")).first()
        weight = F.col("wish") / (total_weight or 1.0)
        rate = weight * float(epochs * (total_bytes or 0)) / F.col("size")
        return materialize(
            sources.withColumns({"weight": weight, "rate": rate}).drop("wish"), "rates"
        )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample ``docs`` at the per-source ``rates`` and shuffle them into a global random order.

    Adds ``copy``, a zero-based index per document, and ``shuffle_key``, from 0 to 1, which ascends within and across
    output partitions. Texts are unchanged, including null, empty and very long ones. Rows with the same id and text
    draw the same count, and a null id is treated like any other. Empty input returns no rows.
    """
    source_col, min_count_col, cdf_col = (
        unique_column_name(docs, name) for name in ("source", "lowest", "steps")
    )
    # Materialize so Spark knows the table's size and can broadcast it if small, or split skewed sources otherwise.
    cdf_tables = materialize(
        _poisson_tables(rates).toDF(source_col, min_count_col, cdf_col), "poisson"
    )
    joined = docs.join(cdf_tables, F.col("source").eqNullSafe(F.col(source_col)))
    joined = joined.withColumn("shuffle_key", F.xxhash64(F.lit(seed), document_key()))
    uniform_sample = _hash_to_uniform(F.col("shuffle_key"))
    count = F.col(min_count_col) + F.size(
        F.filter(cdf_col, lambda cumulative: cumulative <= uniform_sample)
    )
    copies = joined.withColumn(
        "copy", F.explode(F.sequence(F.lit(-1), count - 1))
    ).filter(F.col("copy") >= 0)
    keyed = copies.withColumn(
        "shuffle_key", _hash_to_uniform(F.xxhash64("shuffle_key", "copy"))
    ).drop(source_col, min_count_col, cdf_col)

    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    return keyed.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(by_source)), F.lit(list(by_source.values()))
    ).cast("map<string,double>")
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.coalesce(
        F.try_element_at(lookup, "source"), null_source_weight, F.lit(0.0)
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF table per source: the minimum count and the cumulative probabilities starting from it.

    Probabilities are computed in log space from the ratio ``rate / count`` of consecutive terms, because
    ``exp(-rate)`` underflows to 0 for rates above 745.
    """
    rate = F.col("rate")
    max_deviation = _TAIL_DEVIATIONS * (F.sqrt(rate) + 1)
    support = F.sequence(
        F.greatest(F.floor(rate - max_deviation), F.lit(0)),
        F.ceil(rate + max_deviation),
    )
    counts = rates.filter(rate > 0).select(
        "source", "rate", F.explode(support).alias("times")
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("times")
    log_masses = counts.withColumn(
        "log_mass",
        F.sum(F.log(rate / F.greatest("times", F.lit(1)))).over(running_window),
    )
    masses = log_masses.withColumn(
        "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
    )
    cdf = masses.withColumn(
        "cumulative",
        F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
    )
    return cdf.groupBy("source").agg(F.min("times"), F.collect_list("cumulative"))


def run_source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one epoch of documents, weighting each source by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, repetition_rates(docs))
