"""Clustering of accounts that share a mailbox or an IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.emails import classify_emails
from rollbook.functions.text import null_if_empty
from rollbook.operators.components import connected_components, build_star_edges


def cluster_linked_accounts(members: DataFrame, *, max_accounts: int = 20) -> DataFrame:
    """Assign each member id a ``cluster_id`` and ``cluster_size`` using connected components over shared identifiers.

    A mailbox or IP address shared by more than ``max_accounts`` ids is treated as a placeholder or a proxy. It is
    not evidence of common ownership, so it produces no edges.
    """
    member_id = F.col("member_id")
    accounts = members.filter(member_id.isNotNull())
    match_keys = F.array(
        F.concat(F.lit("mailbox:"), "mailbox"),
        F.concat(F.lit("ip:"), null_if_empty(F.col("ip_address"))),
    )
    memberships = classify_emails(accounts).select(
        member_id.alias("node"), F.explode(match_keys).alias("group")
    )
    components = connected_components(
        build_star_edges(memberships.dropna(), max_accounts)
    )
    return (
        accounts.select(member_id)
        .distinct()
        .join(components, member_id == F.col("node"), "left")
        .select(
            member_id,
            F.coalesce("component", member_id).alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
