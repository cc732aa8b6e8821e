"""Identity resolution for customers who have multiple unique IDs because of account merges."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from orderloom.columns import CUSTOMER_UNIQUE_ID
from orderloom.distributed.components import connected_components
from orderloom.distributed.joins import salted_join
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.operators.customers import filter_identified_sales
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.exports import ExportFolder
from orderloom.sources.staging import stage


def _resolve_record_owners(customers: DataFrame) -> DataFrame:
    """Pick the lowest unique ID per ``customer_id`` as its ``owner``, and flag records with several."""
    grouped_records = filter_identified_sales(customers).groupBy("customer_id")
    is_shared = (F.min(CUSTOMER_UNIQUE_ID) != F.max(CUSTOMER_UNIQUE_ID)).alias(
        "is_shared"
    )
    return grouped_records.agg(F.min(CUSTOMER_UNIQUE_ID).alias("owner"), is_shared)


def _group_linked_persons(customers: DataFrame, owners: DataFrame) -> DataFrame:
    """Assign a ``group_id`` to each unique ID that shares a ``customer_id`` with another.

    Each unique ID is linked only to the record's owner, giving a star graph instead of all pairs.
    """
    shared_records = owners.where("is_shared")
    edges = salted_join(
        filter_identified_sales(customers),
        shared_records,
        "customer_id",
        scatter_by=CUSTOMER_UNIQUE_ID,
    )
    return connected_components(edges, CUSTOMER_UNIQUE_ID, "owner").toDF(
        CUSTOMER_UNIQUE_ID, "group_id"
    )


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Map each unique ID to its identity group: all IDs that share records, directly or transitively."""
    owners = stage(_resolve_record_owners(customers))
    record_counts = owners.groupBy(col("owner").alias(CUSTOMER_UNIQUE_ID)).agg(
        count("*").alias("n_owned")
    )
    members = stage(
        record_counts.join(
            _group_linked_persons(customers, owners), CUSTOMER_UNIQUE_ID, "full"
        )
    )
    linked_members = members.where("group_id IS NOT NULL")
    group_sizes = linked_members.groupBy("group_id").agg(
        count("*").alias("n_persons"), F.sum("n_owned").alias("n_records")
    )
    linked_with_sizes = salted_join(
        linked_members, group_sizes, "group_id", scatter_by=CUSTOMER_UNIQUE_ID
    )
    singletons = members.where("group_id IS NULL").withColumns(
        {
            "group_id": col(CUSTOMER_UNIQUE_ID),
            "n_persons": lit(1),
            "n_records": col("n_owned"),
        }
    )
    return linked_with_sizes.unionByName(singletons).select(
        CUSTOMER_UNIQUE_ID, "group_id", "n_persons", "n_records"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identity groups for the customers export in ``data_dir``."""
    return resolve_identity_groups(ExportFolder(spark, data_dir)["shop_customers"])


def merge_accounts(customers: DataFrame) -> DataFrame:
    """Deduplicate by ``customer_id``, assigning each record the lowest unique ID in its group.

    If a record has conflicting addresses, only the maximum is kept, to avoid fan-out in order joins.
    """
    groups = _group_linked_persons(customers, _resolve_record_owners(customers))
    remapped_customers = salted_join(
        customers, groups, CUSTOMER_UNIQUE_ID, "left", scatter_by="customer_id"
    ).withColumn(CUSTOMER_UNIQUE_ID, coalesce("group_id", CUSTOMER_UNIQUE_ID))
    address_columns = [
        name
        for name in customers.columns
        if name not in ("customer_id", CUSTOMER_UNIQUE_ID)
    ]
    deduplicated = remapped_customers.groupBy("customer_id").agg(
        F.max(struct(CUSTOMER_UNIQUE_ID, *address_columns)).alias("record")
    )
    return deduplicated.select("customer_id", "record.*")


def merged_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the customer table with merged accounts as one customer, counting shared orders once."""
    exports = Mart.open(spark, data_dir, settings).exports
    export_overrides = {
        "shop_customers": stage(merge_accounts(exports["shop_customers"]))
    }
    return cast_decimals_to_double(
        Mart(ChainMap(export_overrides, exports), settings).customers
    )
