"""Identity resolution for emails that share an account or a device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tokentrail.functions.columns import stack_columns
from tokentrail.operators.components import connected_components, relabel
from tokentrail.operators.joins import join_summary
from tokentrail.sources.scratch import ScratchWorkspace, materialize

LINK_COLUMNS = ("user_account_uuid", "user_serial")


def linked_identities(events: DataFrame) -> DataFrame:
    """Return each email with the minimum email and size of its transitively linked group.

    Emails that share an account or device are linked to their minimum email rather than
    pairwise, so even a device shared by all users adds only one edge per email.
    """
    identifiers = stack_columns({name: col(name) for name in LINK_COLUMNS}).alias(
        "kind", "value"
    )
    events_with_email = events.where(col("user_email") != "")
    with ScratchWorkspace() as workspace:
        email_identifiers = workspace.materialize(
            events_with_email.select("user_email", identifiers).distinct()
        )
        links = email_identifiers.where(col("value") != "").withColumnRenamed(
            "user_email", "a"
        )
        min_emails = links.groupBy("kind", "value").agg(F.min("a").alias("b"))
        labels = connected_components(
            join_summary(links, min_emails, ["kind", "value"]), workspace
        )

        emails = email_identifiers.select(
            "user_email", col("user_email").alias("component")
        ).distinct()
        members = relabel(emails, "component", labels)
        groups = members.groupBy("component").agg(
            F.min("user_email").alias("group_email"), count("*").alias("group_size")
        )
        return materialize(
            join_summary(members, groups, ["component"]).drop("component")
        )
