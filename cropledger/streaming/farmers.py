"""Apply farmer updates that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.marketplace import calls as api
from cropledger.marketplace import refusals, writes
from cropledger.marketplace.calls import ARRIVAL_ORDER
from cropledger.marketplace.ledger import MarketplaceWriter
from cropledger.schemas import CONTACT_FIELDS
from cropledger.sources.scratch import materialize

# One row per updated farmer: the latest valid request and a running count of valid requests.
_CHANGES_TABLE = "farmer_changes"


def apply_batch(validated_df: DataFrame, writer: MarketplaceWriter) -> None:
    """Upsert a batch of deduplicated, validated requests into the farmers table.

    An older request never overwrites a newer one.
    """
    store = writer.store
    resolved_df = writes.resolve_updates(
        materialize(validated_df), writer.table("farmers")
    )
    is_applied = F.col("outcome") == api.UPDATED
    rejected_df = refusals.explain_rejections(resolved_df).select(
        *refusals.REJECTION_COLUMNS
    )
    store.append("refused_farmer_changes", rejected_df)

    updates_df = resolved_df.filter(is_applied).select(
        "farmer_id", *ARRIVAL_ORDER, *CONTACT_FIELDS, F.lit(1).alias("valid_requests")
    )
    if _CHANGES_TABLE in store:
        updated_ids_df = updates_df.select("farmer_id").distinct()
        updates_df = updates_df.unionByName(
            store.read(_CHANGES_TABLE).join(updated_ids_df, "farmer_id", "left_semi")
        )
    merged_df = updates_df.groupBy("farmer_id").agg(
        F.max(F.struct(*ARRIVAL_ORDER, *CONTACT_FIELDS)).alias("latest"),
        F.sum("valid_requests").alias("valid_requests"),
    )
    changes_df = store.upsert(
        _CHANGES_TABLE,
        merged_df.select("farmer_id", "latest.*", "valid_requests"),
        ["farmer_id"],
    )
    writer.upsert_farmers(changes_df)


def get_current_farmers(writer: MarketplaceWriter) -> DataFrame:
    """Return the stored farmers, each with its ``valid_requests`` count."""
    counts_df = writer.store.read(_CHANGES_TABLE).select("farmer_id", "valid_requests")
    return (
        writer.table("farmers")
        .join(counts_df, "farmer_id", "left")
        .fillna({"valid_requests": 0})
    )
