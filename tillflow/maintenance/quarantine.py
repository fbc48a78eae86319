"""Reprocesses quarantined messages and moves the repairable ones to the accepted events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.quality import mend_messages
from tillflow.operators.rows import semi_join
from tillflow.sources.lake import Lake
from tillflow.sources.workspace import materialize


def reprocess_quarantined_messages(lake: Lake) -> DataFrame:
    """Move messages that pass validation after repair from `quarantine` to `accepted_events`, leaving the rest as is.

    Returns every processed message with repairs applied and a `recovered` flag. Events already appended by an
    interrupted run are not duplicated.
    """
    quarantine = lake.table("quarantine")
    accepted = lake.table("accepted_events")

    def revalidate(quarantined: DataFrame) -> DataFrame:
        messages = quarantined.select(
            F.struct("*").alias("held"), "message_id", "broker_time", "payload"
        )
        return mend_messages(messages).withColumn("recovered", F.isnull("reason"))

    revalidated = materialize(revalidate(quarantine.read()).drop("held", "payload"))
    recovered = revalidated.where("recovered")
    events = recovered.select(*accepted.layout.columns)
    already_accepted = semi_join(
        accepted.read(accepted.partitions_of(events)),
        events,
        ["message_id", "event_id"],
    )
    accepted.append(accepted.clustered(events.exceptAll(already_accepted)))
    partitions = quarantine.partitions_of(recovered)
    quarantine.rewrite(
        partitions,
        lambda quarantined: revalidate(quarantined)
        .where("NOT recovered")
        .select("held.*"),
    )
    return revalidated
