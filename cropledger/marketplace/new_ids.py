"""Resolve farmer updates that reference an id assigned earlier in the same request log.

Ids are assigned sequentially to successful registrations, and a registration's success can depend
on such an update. One wrong estimate therefore shifts every later id, and another iteration would
fix little more than that one error. Instead, the requests from the first mismatch onward are
replayed sequentially, in batches of bounded size.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.functions.text import strip
from cropledger.marketplace import calls as api
from cropledger.marketplace import writes
from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import with_row_number
from cropledger.sources.scratch import materialize

STEPS_PER_STRETCH = 500_000


def assign_farmer_ids(registrations: DataFrame, max_id: int) -> DataFrame:
    """Assign a sequential ``new_id`` above ``max_id`` to each ``step`` that registered a farmer."""
    ranked = with_row_number(registrations.select("step"), [], ["step"], "rank")
    return ranked.select("step", (F.col("rank") + max_id).alias("new_id"))


def link_updates_to_registrations(updates: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Map each update's ``step`` to the earlier step that ``registered`` its farmer, if any."""
    id_lookup = LookupTable.stored(
        new_ids.selectExpr("new_id AS farmer_id", "step AS registered")
    )
    linked = id_lookup.join(updates, ["farmer_id"], identity=["step"]).filter(
        "registered < step"
    )
    return materialize(linked.select("step", "registered"))


def find_first_mismatch(
    assumed_links: DataFrame, derived_links: DataFrame
) -> int | None:
    """Return the earliest step at which two sets of links differ, or None if they match."""
    mismatches = assumed_links.exceptAll(derived_links).union(
        derived_links.exceptAll(assumed_links)
    )
    return mismatches.agg(F.min("step")).first()[0]


def correct_farmer_ids(
    outcomes: DataFrame, farmers: DataFrame, max_id: int, start: int
) -> DataFrame:
    """Recompute new ids through one batch from ``start``, assuming earlier outcomes are correct."""
    finalized = outcomes.filter(F.col("step") < start)
    snapshot = writes.apply_changes(farmers, writes.get_latest_changes(finalized))
    is_created = F.col("outcome") == api.CREATED
    in_batch = F.col("step").between(start, start + STEPS_PER_STRETCH - 1)
    requests = outcomes.filter(in_batch & (F.col("outcome") != api.VALIDATION_ERROR))
    replayed = _replay_registrations(
        requests, snapshot, max_id + finalized.filter(is_created).count()
    )
    return assign_farmer_ids(
        outcomes.filter(is_created & ~in_batch).select("step").union(replayed), max_id
    )


def _replay_registrations(
    requests: DataFrame, farmers: DataFrame, last_id: int
) -> DataFrame:
    """Return the steps that register a farmer, collecting only the referenced farmer data."""
    phone = strip("phone").alias("phone")
    is_registration = api.matches_endpoint("create_farmer")
    requests = requests.select(
        "step", is_registration.alias("registers"), "farmer_id", phone
    )
    farmers = materialize(farmers.select("farmer_id", phone))
    referenced_farmers = farmers.join(requests, "farmer_id", "left_semi")
    phone_counts = farmers.groupBy("phone").count().join(requests, "phone", "left_semi")

    def replay_batch(batch: pa.Table) -> pa.Table:
        phone_by_farmer = {}
        holder_counts = Counter()
        registered_steps = []
        for row in batch.sort_by("step", null_placement="at_start").to_pylist():
            step = row["step"]
            farmer_id = row["farmer_id"]
            phone_number = row["phone"]
            if row["count"]:
                holder_counts[phone_number] = row["count"]
            elif step is None:
                phone_by_farmer[farmer_id] = phone_number
            elif not holder_counts[phone_number] and (
                row["registers"] or farmer_id in phone_by_farmer
            ):
                if row["registers"]:
                    registered_steps.append(step)
                    farmer_id = last_id + len(registered_steps)
                else:
                    holder_counts[phone_by_farmer[farmer_id]] -= 1
                phone_by_farmer[farmer_id], holder_counts[phone_number] = (
                    phone_number,
                    1,
                )
        return pa.table({"step": pa.array(registered_steps, pa.int64())})

    replay_input = requests.unionByName(referenced_farmers, allowMissingColumns=True)
    replay_input = replay_input.unionByName(phone_counts, allowMissingColumns=True)
    return materialize(replay_input.groupBy().applyInArrow(replay_batch, "step bigint"))
