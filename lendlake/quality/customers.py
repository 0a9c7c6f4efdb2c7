"""Customer id checks: duplicate keys, coverage across feeds, and ids that share an identity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.arithmetic import ratio
from lendlake.functions.flags import pattern_flag
from lendlake.functions.text import pack_texts
from lendlake.operators.components import connected_components
from lendlake.operators.joins import skew_join
from lendlake.operators.rows import quoted, union_tagged
from lendlake.plans.silver import CUSTOMER_PREFIX, repaired_id
from lendlake.profiling.validity import SSN_PATTERN
from lendlake.sources.feeds import CUSTOMER_ID, CUSTOMER_MONTH_KEY, SNAPSHOT_DATE

# Entered when the real SSN is unknown, so it does not identify a customer.
PLACEHOLDER_SSN = "000-00-0000"


def find_duplicate_keys(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate customer-month keys in each feed, which would fan out the gold join.

    ``distinct_rows`` above 1 means that the rows conflict. ``id_spellings`` is 2 if the id appears
    both with and without its prefix. Rows are grouped by content first to reduce hot-key skew.
    """
    keyed_dfs = {}
    for feed, df in bronze_dfs.items():
        value_cols = [
            F.col(quoted(name)) for name in df.columns if name not in CUSTOMER_MONTH_KEY
        ]
        keyed_dfs[feed] = df.filter(F.col(CUSTOMER_ID) != "").select(
            repaired_id(F.col(CUSTOMER_ID)).alias(CUSTOMER_ID),
            SNAPSHOT_DATE,
            pack_texts(value_cols).alias("content"),
            F.when(F.col(CUSTOMER_ID).startswith(CUSTOMER_PREFIX), 1)
            .otherwise(2)
            .alias("spelling"),
        )
    return (
        union_tagged(keyed_dfs, "feed")
        .groupBy("feed", *CUSTOMER_MONTH_KEY, "content")
        .agg(F.count("*").alias("copies"), F.bit_or("spelling").alias("spellings"))
        .groupBy("feed", *CUSTOMER_MONTH_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.bit_count(F.bit_or("spellings")).alias("id_spellings"),
        )
        .filter(F.col("row_count") > 1)
    )


def count_customer_overlap(silver_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the customers that appear in each combination of feeds."""
    flags = {f"in_{feed}": F.bool_or(F.col("feed") == feed) for feed in silver_dfs}
    ids_df = union_tagged(
        {feed: df.select(CUSTOMER_ID) for feed, df in silver_dfs.items()}, "feed"
    )
    return (
        ids_df.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(*[flag.alias(name) for name, flag in flags.items()])
        .groupBy(*flags)
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "share", ratio("customers", F.sum("customers").over(Window.partitionBy()))
        )
    )


def identity_clusters(attributes_df: DataFrame) -> DataFrame:
    """Cluster customers whose raw profiles are linked by shared SSNs, directly or transitively.

    Each customer is linked to the minimum id with the same SSN rather than pairwise, so the edge
    count stays linear even if millions share one SSN. No SSN is stored or returned.
    """
    profiles_df = attributes_df.filter(F.col(CUSTOMER_ID) != "").select(
        repaired_id(F.col(CUSTOMER_ID)).alias(CUSTOMER_ID), "ssn"
    )
    is_valid_ssn = pattern_flag(F.col("ssn"), SSN_PATTERN) & (
        F.col("ssn") != PLACEHOLDER_SSN
    )
    customer_ssns_df = profiles_df.filter(is_valid_ssn).distinct()
    shared_ssns_df = (
        customer_ssns_df.groupBy("ssn")
        .agg(F.min(CUSTOMER_ID).alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges_df = skew_join(customer_ssns_df, shared_ssns_df, ["ssn"]).select(
        CUSTOMER_ID, "first_holder"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", CUSTOMER_ID
    )
    return (
        profiles_df.select(CUSTOMER_ID)
        .distinct()
        .join(components_df, CUSTOMER_ID, "left")
        .select(
            CUSTOMER_ID,
            F.coalesce("component", CUSTOMER_ID).alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
