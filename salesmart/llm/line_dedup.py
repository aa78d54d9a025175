"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import shingles_numpy, shingles_sql
from salesmart.llm.corpus import document_key, bind_once, read_table, unique_column_name
from salesmart.llm.minhash import (
    LineMatchConfig,
    ShingleBackend,
    shared_buckets,
    similar_components,
)
from salesmart.operators.joins import join_grouped
from salesmart.operators.sieve import bloom_filter_join
from salesmart.sources.scratch import ScratchTable, materialize

_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    keep_emptied: bool = True,
    use_numpy: bool = False,
) -> DataFrame:
    """Keep only the first line of each connected component of duplicates, and add a ``lines_removed`` count.

    Texts are split on line feeds. Two lines are connected if they are identical or similar according to ``config``.
    A component's first line is the earliest one in the document with the smallest id, nulls last.
    If ``n_chars`` is present, it is recomputed for modified texts.

    Blank lines are always kept, and null and empty texts are returned unchanged. Lines are never truncated for
    comparison. Rows with the same id and text count as one document and get the same result. A document with all
    its content removed is dropped unless ``keep_emptied`` is set. Empty input returns no rows.

    Uses only built-in functions by default. With ``use_numpy``, shingles are hashed in Python, which is cheaper.
    """
    key_col = unique_column_name(docs, "document")
    duplicates_col = unique_column_name(docs, "surplus")
    duplicates = _find_duplicate_lines(
        docs, config, shingles_numpy if use_numpy else shingles_sql
    )
    joined = docs.withColumn(key_col, document_key()).join(
        duplicates.toDF(key_col, duplicates_col).hint("shuffle_hash"), key_col, "left"
    )

    def remove_duplicates(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicates_col
        )
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    is_unchanged = F.col(duplicates_col).isNull()
    text = F.when(is_unchanged, F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), remove_duplicates)
    )
    result = joined.withColumns(
        {
            "text": text,
            "lines_removed": F.zeroifnull(F.array_size(duplicates_col)).cast("long"),
        }
    )
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    if not keep_emptied:
        result = result.filter(is_unchanged | _has_content("text"))
    return result.drop(key_col, duplicates_col)


def _has_content(text_col: str) -> Column:
    return F.ltrim(text_col, F.lit(_WHITE_SPACE)) != ""


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line with its location in ``place``. ``node`` and ``check`` form its 128-bit hash."""
    keyed = docs.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(_has_content("line")).select(
        F.struct("document", "number").alias("place"),
        F.xxhash64("line").alias("node"),
        F.xxhash64(F.lit(1), "line").alias("check"),
        "line",
    )


def _find_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig, backend: ShingleBackend
) -> DataFrame:
    """Return the key of each affected document with the line numbers to remove."""
    lines = _lines(docs)
    with (
        ScratchTable(backend.band_buckets(lines, config), "line_bands") as banded,
        shared_buckets(banded) as members,
        _find_candidate_lines(lines, banded, members) as candidates,
        ScratchTable(
            candidates.drop("place").dropna().dropDuplicates(["node"]), "line_texts"
        ) as texts,
    ):
        roots = similar_components(members, texts.drop("check"), config, backend)
        root_lookup = texts.join(roots, "node", "left").select(
            "node", "check", F.coalesce("root", "node").alias("root")
        )
        check_hash = F.when(F.col("root").isNull(), F.col("check")).otherwise(0)
        component_key = {"root": F.coalesce("root", "node"), "check": check_hash}
        labeled = candidates.join(
            root_lookup.hint("shuffle_hash"), ["node", "check"], "left"
        ).withColumns(component_key)
        first_lines = (
            labeled.groupBy(*component_key)
            .agg(F.min("place").alias("first"))
            .hint("shuffle_hash")
        )
        duplicates = join_grouped(labeled, first_lines, list(component_key)).filter(
            F.col("place") != F.col("first")
        )
        return materialize(
            duplicates.groupBy("place.document").agg(
                F.collect_set("place.number").alias("lines")
            ),
            "surplus",
        )


def _find_candidate_lines(
    lines: DataFrame, banded: DataFrame, members: DataFrame
) -> ScratchTable:
    """Find lines that have an exact duplicate or share a bucket. Only the latter keep their text, for comparison."""
    exact_duplicates = banded.filter(F.col("copies") > 1).select(
        "node", F.lit(False).alias("compared")
    )
    candidates = exact_duplicates.union(members.select("node", F.lit(True)))
    text = F.when(F.col("compared"), F.col("line")).alias("line")
    with ScratchTable(
        candidates.groupBy("node").agg(F.max("compared").alias("compared")),
        "wanted_lines",
    ) as nodes:
        return ScratchTable(
            bloom_filter_join(lines, nodes, "node").select(
                "place", "node", "check", text
            ),
            "suspect_lines",
        )


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents and remove exact and near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents"))
