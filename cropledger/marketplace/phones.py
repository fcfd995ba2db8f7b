"""Resolve an ordered sequence of phone number claims, where each depends on the earlier ones.

A claim is granted if its owner already holds the phone or nobody does; the owner then releases
any other phone. To avoid scanning the whole sequence in one task, this uses fixed-point iteration:
all claims are evaluated in parallel against tentative decisions, and the results feed the next
pass. Each pass corrects the earliest wrong decision, so the iteration terminates, and the correct
decisions are its only fixed point.

Owners with no phone conflicts are resolved up front. After the first pass, only the claims that a
changed decision can affect are re-evaluated.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.operators.lookup import LookupTable
from cropledger.operators.ordering import (
    STEPS_PER_BLOCK,
    with_preceding_max,
    with_preceding_sum,
)
from cropledger.sources.scratch import materialize, materialize_with_metrics

# Each pass resolves one more link in every chain of dependent claims. Chains longer than this are
# rare; for those, later passes also process each batch of unresolved claims sequentially.
_PLAIN_PASSES = 8
_MIN_STRETCHES = 8


def settle_claims(
    claims: DataFrame, holdings: DataFrame, block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Add ``granted`` to claims (step, owner, phone), given the initial holdings (owner, phone).

    Steps are unique and start at 1. ``claims`` is read several times and should be materialized.
    """
    claims = claims.select("step", "owner", "phone")
    events = _find_conflicting_claims(claims, holdings)
    group_sizes = (
        events.groupBy(key).count().select("count") for key in ("owner", "phone")
    )
    (max_group_size,) = DataFrame.union(*group_sizes).agg(F.max("count")).first()
    if max_group_size is None:
        return claims.withColumn("granted", F.lit(True))
    block_size = block if max_group_size > block else None

    # All claims start as granted. Each pass appends a DataFrame of those whose decision flipped.
    flips: list[DataFrame] = []
    while True:
        if not flips:
            evaluated = _judge(_with_tentative_decision(events, flips), block_size)
        elif len(flips) < _PLAIN_PASSES:
            phones, affected = _find_affected_events(events, flips[-1])
            evaluated = _semi_join(
                phones,
                _judge(_with_tentative_decision(affected, flips), block_size),
                affected,
            )
        else:
            all_evaluated = _judge(_with_tentative_decision(events, flips), block_size)
            evaluated = _resolve_sequentially(
                all_evaluated, *_plan_unresolved_ranges(events, flips[-1], block)
            )
        changes, metrics = materialize_with_metrics(
            evaluated.filter("verdict != granted").select("step", "owner"),
            claims=F.count("*"),
        )
        if not metrics["claims"]:
            return materialize(_with_tentative_decision(claims, flips))
        flips.append(changes)


def _find_conflicting_claims(claims: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the claims and initial holding (as step 0) of each owner with a phone conflict."""
    events = claims.unionByName(holdings.withColumn("step", F.lit(0)))
    is_shared = (F.min("owner") < F.max("owner")) & (F.max("step") > 0)
    shared_phones = (
        events.groupBy("phone").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return materialize(
        _get_owner_events(events, LookupTable.derived(shared_phones.select("phone")))
    )


def _find_affected_events(
    events: DataFrame, changes: DataFrame
) -> tuple[LookupTable, DataFrame]:
    """Return the phones whose holders may change, and all events needed to re-evaluate them."""
    changed_owner_events = events.join(changes.select("owner"), "owner", "left_semi")
    phones = LookupTable.derived(changed_owner_events.select("phone").distinct())
    return phones, _get_owner_events(events, phones)


def _get_owner_events(events: DataFrame, phones: LookupTable) -> DataFrame:
    return _semi_join(
        LookupTable.derived(_semi_join(phones, events).select("owner").distinct()),
        events,
    )


def _semi_join(
    keys: LookupTable, rows: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    return keys.join(
        rows,
        keys.table.columns,
        "left_semi",
        identity=["step", "owner"],
        key_source=key_source,
    )


def _with_tentative_decision(events: DataFrame, flips: list[DataFrame]) -> DataFrame:
    """Add ``granted``, which is true if the decision has flipped an even number of times."""
    if not flips:
        return events.withColumn("granted", F.lit(True))
    flip_counts = reduce(DataFrame.union, flips).groupBy("step", "owner").count()
    granted = (F.coalesce("count", F.lit(0)) % 2 == 0).alias("granted")
    return events.join(flip_counts, ["step", "owner"], "left").select(
        *events.columns, granted
    )


def _plan_unresolved_ranges(
    events: DataFrame, changes: DataFrame, block: int
) -> tuple[int, int]:
    """Return the step up to which all claims are resolved, and the batch size for later steps."""
    (resolved_step,), (max_step,) = (
        changes.agg(F.min("step")).first(),
        events.agg(F.max("step")).first(),
    )
    return resolved_step, min(block, math.ceil(max_step / _MIN_STRETCHES))


def _judge(events: DataFrame, block: int | None) -> DataFrame:
    """Evaluate each claim against the tentative decisions, adding the owner's ``previous`` phone,
    the number of ``holders`` of the claimed phone, and the resulting ``verdict``."""
    grant = F.when(F.col("granted"), F.struct("step", "phone"))
    claims = with_preceding_max(events, ["owner"], grant, "last_grant", block).filter(
        "step > 0"
    )
    claims = claims.select(*events.columns, F.col("last_grant.phone").alias("previous"))
    initial_holders = (
        events.filter("step = 0")
        .groupBy("phone", "step")
        .agg(F.count("*").alias("change"))
    )

    is_same_phone = F.col("phone").eqNullSafe(F.col("previous"))
    changes_phone = F.col("granted") & ~is_same_phone
    acquire = F.struct("phone", changes_phone.cast("int").alias("change"))
    release = F.struct(
        F.when(changes_phone, F.col("previous")).alias("phone"),
        F.lit(-1).alias("change"),
    )
    holder_deltas = (
        claims.select(
            "step", "owner", "granted", "previous", F.inline(F.array(acquire, release))
        )
        .dropna(subset="phone")
        .unionByName(initial_holders, allowMissingColumns=True)
    )
    holder_counts = with_preceding_sum(
        holder_deltas, ["phone"], F.col("change"), "holders", block
    )
    evaluated = holder_counts.filter("step > 0 AND change >= 0").drop("change")
    return evaluated.withColumn("verdict", is_same_phone | (F.col("holders") == 0))


def _resolve_sequentially(
    evaluated: DataFrame, resolved_step: int, batch_size: int
) -> DataFrame:
    """Refine the verdicts after ``resolved_step`` by replaying each batch of steps in order."""

    def replay_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("step")
        phone_by_owner = {}
        holder_deltas = Counter()
        verdicts = []
        for claim in batch.itertuples():
            current_phone = phone_by_owner.setdefault(claim.owner, claim.previous)
            verdict = (
                current_phone == claim.phone
                or claim.holders + holder_deltas[claim.phone] == 0
            )
            if claim.granted:
                holder_deltas[claim.phone] -= 1
                holder_deltas[claim.previous] += 1
            if verdict:
                holder_deltas[claim.phone] += 1
                holder_deltas[current_phone] -= 1
                phone_by_owner[claim.owner] = claim.phone
            verdicts.append(verdict)
        return batch.assign(verdict=verdicts)

    unresolved = evaluated.filter(F.col("step") > resolved_step)
    return unresolved.groupBy(F.floor(F.col("step") / batch_size)).applyInPandas(
        replay_batch, evaluated.schema
    )
