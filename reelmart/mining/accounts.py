"""Identity resolution: link accounts that are likely operated by the same people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from reelmart.operators.components import connected_components
from reelmart.operators.joins import splittable_join
from reelmart.operators.pairing import filter_not_null
from reelmart.operators.ranking import get_top_n_per_group
from reelmart.sources.scratch import materialize


def link_accounts(
    reviews: DataFrame, logs: DataFrame, max_sharers: int = 20
) -> DataFrame:
    """Assign each `cid` to a connected component, linked by shared IP addresses or phone numbers.

    Values used by more than `max_sharers` accounts, such as a gateway IP, do not identify a person
    and are ignored. `group_id` is the group's smallest cid.
    """
    contact_accounts = materialize(_find_contact_accounts(reviews, logs, max_sharers))
    # Linking each account to the contact's smallest cid connects them all with one edge each.
    shared_contacts = (
        contact_accounts.groupBy("kind", "contact")
        .agg(F.min("cid").alias("first_cid"), count("*").alias("sharers"))
        .filter(col("sharers").between(2, max_sharers))
    )
    edges = splittable_join(
        contact_accounts, shared_contacts, ["kind", "contact"]
    ).select("cid", "first_cid")
    components = connected_components(edges).toDF("cid", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    accounts = (
        filter_not_null(reviews, "cid")
        .select("cid")
        .distinct()
        .join(components, "cid", "left")
        .withColumn("group_id", coalesce("group_id", "cid"))
    )
    return splittable_join(accounts, group_sizes, ["group_id"], "left").selectExpr(
        "cid", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def _find_contact_accounts(
    reviews: DataFrame, logs: DataFrame, max_sharers: int
) -> DataFrame:
    """Return distinct (`kind`, `contact`, `cid`) rows, capping the accounts per review id.

    `max_sharers` + 1 accounts are enough to exclude all of a review id's contacts, so the cap
    avoids a many-to-many join explosion on ids that are skewed in both inputs.
    """
    reviewers = (
        filter_not_null(reviews, "id_review", "cid")
        .select("id_review", "cid")
        .distinct()
    )
    capped_reviewers = get_top_n_per_group(
        reviewers, ["id_review"], ["cid"], max_sharers + 1
    )
    unpivoted = logs.unpivot("id_review", ["ip", "phone_number"], "kind", "contact")
    contacts = filter_not_null(unpivoted, "id_review", "contact").distinct()
    matched = splittable_join(contacts, capped_reviewers, ["id_review"])
    return matched.select("kind", "contact", "cid").distinct()
