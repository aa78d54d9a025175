"""Detect and merge duplicate customer accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.components import connected_components
from salesmart.operators.joins import join_grouped
from salesmart.plans.analysis.customers import with_revenue_per_order
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource, Source, replacing

# Two accounts match when both columns of any one of these pairs are equal.
MATCH_RULES = (("company_name", "country"), ("contact_name", "city"))


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, trim leading and trailing spaces, and collapse repeated spaces."""
    return F.lower(F.regexp_replace(F.trim(text), " {2,}", " "))


def build_match_edges(
    customers: DataFrame, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build graph edges connecting the accounts that match under ``rules``. Nulls and empty strings never match.

    Each account is linked only to the smallest id among its matches, so a name shared by n accounts
    produces n edges rather than one per pair.
    """
    key_structs = [
        F.struct(
            F.lit(rule_id).alias("rule"),
            normalize_text(name_col).alias("name"),
            normalize_text(location_col).alias("place"),
        )
        for rule_id, (name_col, location_col) in enumerate(rules)
    ]
    match_keys = customers.select("customer_id", F.inline(F.array(*key_structs)))
    valid_keys = match_keys.filter((F.col("name") != "") & (F.col("place") != ""))
    join_keys = ["rule", "name", "place"]
    anchors = valid_keys.groupBy(join_keys).agg(
        F.min("customer_id").alias("anchor"), F.count("*").alias("accounts")
    )
    return join_grouped(
        valid_keys, anchors.filter(F.col("accounts") > 1), join_keys
    ).select("customer_id", "anchor")


def find_duplicate_groups(
    customers: DataFrame, rules: Sequence[tuple[str, str]] = MATCH_RULES
) -> DataFrame:
    """Group accounts by transitive matches, returning each account with its group's smallest id and size."""
    components = connected_components(build_match_edges(customers, rules)).toDF(
        "customer_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    assignments = customers.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")
    )
    groups = join_grouped(assignments, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
    return groups.select("customer_id", "group_id", "group_size")


def merge_accounts(source: Source, groups: DataFrame) -> Source:
    """Merge each group from :func:`find_duplicate_groups` into one account that owns all the group's orders.

    The fact table and all reports can be built from the returned source. Accounts not in ``groups`` are unchanged,
    so it can be filtered to approved merges. Orders with a null or unknown customer are also unchanged.
    """
    id_mapping = groups.filter(F.col("customer_id") != F.col("group_id")).select(
        "customer_id", "group_id"
    )
    headers = source["order_headers"]
    customers = source["customers"]
    remapped_headers = headers.join(id_mapping, "customer_id", "left").withColumn(
        "customer_id", F.nvl("group_id", "customer_id")
    )
    deduplicated_customers = customers.join(id_mapping, "customer_id", "left_anti")
    return replacing(
        source,
        order_headers=remapped_headers.select(headers.columns),
        customers=deduplicated_customers,
    )


def run_customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the customer accounts that a migration should merge."""
    return find_duplicate_groups(ParquetSource(spark, source_dir)["customers"])


def run_merged_customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all-time order count, net revenue and number of ``accounts`` for each deduplicated company."""
    source = ParquetSource(spark, source_dir)
    groups = materialize(find_duplicate_groups(source["customers"]), "account_groups")
    merged_source = merge_accounts(source, groups)
    companies = (
        merged_source["customers"]
        .join(groups, "customer_id")
        .select(
            "customer_id",
            F.col("company_name").alias("companyname"),
            "country",
            F.col("group_size").alias("accounts"),
        )
    )
    return with_revenue_per_order(
        companies, model.order_totals(merged_source), ["customer_id"]
    )
