"""Groups of users linked through shared cards (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.components import connected_components
from ledgerline.session import checkpoint_dir


def user_card_links(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct (user_id, card_id) links from payments and from card registrations."""
    paid = raw.where(F.col("user_id").isNotNull() & F.col("card_id").isNotNull()).select("user_id", "card_id")
    held = cards.where(F.col("user_id").isNotNull()).select("user_id", F.col("id").alias("card_id"))
    return paid.union(held).distinct()


def shared_card_user_groups(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Users joined by a path of shared cards, labelled by the smallest user id in the group.

    Every card ties its users to the smallest of them, which keeps the links as many as the
    pairs of user and card however popular a card is; the groups are the connected
    components of these links.
    """
    checkpoint_dir(raw.sparkSession)
    users = user_card_links(raw, cards).checkpoint()
    smallest = users.groupBy("card_id").agg(F.min("user_id").alias("dst"))
    links = users.join(smallest, "card_id").select(F.col("user_id").alias("src"), "dst")
    labels = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("user_id", F.col("label").alias("group_id"), F.col("group_size").cast("long"))
    )
