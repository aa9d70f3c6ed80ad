"""Attribute each blood panel to a single owner among the users matched to it by surname."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.text import name_key
from pulsefold.plans.labs.patients import get_roster_users
from pulsefold.plans.labs.values import drop_missing_reg_no
from pulsefold.plans.people import identity_clusters
from pulsefold.workspace import materialize

KEEP = "keep"
ADD = "add"
WITHDRAW = "withdraw"
REVIEW = "review"


def resolve_lab_number_owners(
    roster: DataFrame, people: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the `owner_id` of each `reg_no` whose roster rows all match one identity cluster.

    Rows match on first name and either surname, ignoring case and surrounding spaces. Each name is
    pre-aggregated to its min and max cluster ID, so common names do not fan out the join.
    """
    name_keys = ["first", "last"]
    user_names = people.select(
        "user_id", _normalize_name("first_name"), _normalize_name("surname")
    )
    name_clusters = (
        user_names.toDF("user_id", *name_keys)
        .dropna()
        .distinct()
        .join(clusters, "user_id")
    )
    cluster_ranges = name_clusters.groupBy(*name_keys).agg(
        F.min("cluster_id").alias("lowest"), F.max("cluster_id").alias("highest")
    )
    surnames = F.array(_normalize_name("store_surname"), _normalize_name("last_name"))
    roster_names = roster.select("lab_id", _normalize_name("first_name"), surnames)
    entries = roster_names.toDF("reg_no", "first", "either")
    candidates = (
        drop_missing_reg_no(entries).distinct().withColumn("last", F.explode("either"))
    )
    range_aggs = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    entry_matches = (
        candidates.join(cluster_ranges, name_keys, "left")
        .groupBy(*entries.columns)
        .agg(*range_aggs)
    )
    reg_no_matches = entry_matches.groupBy("reg_no").agg(
        *range_aggs, F.every(F.isnotnull("lowest")).alias("all_fit")
    )
    return reg_no_matches.filter("all_fit AND lowest = highest").selectExpr(
        "reg_no", "lowest AS owner_id"
    )


def plan_attribution_actions(
    panels: DataFrame, roster: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the `action` for each panel and each `user_id` that is or should be linked to it.

    Linked users in the owner's cluster keep the panel, and it is withdrawn from the rest. If no
    user keeps it, it is added to the owner. Panels without a clear owner are flagged for review.
    Actions depend only on the lab number, so they are computed once per number before the join.
    """
    clusters = materialize(identity_clusters(people).drop("cluster_size"))
    owners = materialize(resolve_lab_number_owners(roster, people, clusters))
    linked_users = (
        get_roster_users(roster, people).select("reg_no", "user_id").dropna().distinct()
    )
    action = (
        F.when(F.isnull("owner_id"), REVIEW)
        .when(F.col("cluster_id") == F.col("owner_id"), KEEP)
        .otherwise(WITHDRAW)
    )
    user_actions = linked_users.join(clusters, "user_id").join(owners, "reg_no", "left")
    user_actions = user_actions.select(
        "reg_no", "user_id", "owner_id", action.alias("action")
    )
    unlinked_owners = owners.join(
        user_actions.filter(F.col("action") == KEEP), "reg_no", "anti"
    )
    add_actions = unlinked_owners.withColumns(
        {"user_id": F.col("owner_id"), "action": F.lit(ADD)}
    )
    panel_actions = drop_missing_reg_no(panels).join(
        materialize(user_actions.unionByName(add_actions)), "reg_no", "left"
    )
    return panel_actions.fillna({"action": REVIEW})[
        "panel_id", "user_id", "reg_no", "owner_id", "action"
    ]


def _normalize_name(column_name: str) -> Column:
    return F.nullif(name_key(F.trim(column_name)), F.lit(""))
