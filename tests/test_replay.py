"""Tests that batch replay of API requests matches a sequential reference implementation."""

import json
import random
from datetime import date

import pyarrow as pa
import pytest

from cropledger.marketplace import jobs, new_ids, phones, replay
from cropledger.marketplace.calls import ID_COLUMNS
from cropledger.marketplace.replay import FARMER_WRITES
from cropledger.sources.store import Store
from cropledger.sources.tables import read_table
from tests import one_by_one
from tests.odd_rows import BUYER_REQUIREMENT, make_api_request, contact, make_offer
from tests.support import assert_same_rows, collect_rows


def assert_same_tables(store: Store, expected: dict, table_names) -> None:
    for name in table_names:
        expected_rows = (tuple(row.values()) for row in expected[name].values())
        assert_same_rows(collect_rows(store.read(name)), expected_rows)


def assert_replay_matches_sequential(spark, data_dir: str, out_dir: str) -> None:
    expected, tables = one_by_one.replay(data_dir)
    responses = jobs.replay_request_log(spark, data_dir, out_dir).collect()
    assert len(responses) == len(expected)
    for response in responses:
        outcome, rows = expected[response.request_id]
        assert (response.outcome, response.result_rows) == (
            outcome,
            None if rows is None else len(rows),
        )
        if outcome == "FOUND":
            expected_row = {
                name: bool(v) if name == "verified" else v
                for name, v in rows[0].items()
            }
            assert json.loads(response.answer) == json.loads(
                json.dumps(expected_row, default=str)
            )
    assert_same_tables(Store(spark, out_dir), tables, ID_COLUMNS)


def test_farmer_replay_matches_sequential(spark, data_dir, out_dir):
    expected, tables = one_by_one.replay(data_dir, FARMER_WRITES, new_ids_known=False)
    outcomes_df = jobs.replay_farmer_requests(spark, data_dir, out_dir).drop("endpoint")
    assert_same_rows(
        collect_rows(outcomes_df),
        ((key, outcome) for key, (outcome, _) in expected.items()),
    )
    assert_same_tables(Store(spark, out_dir), tables, ["farmers"])


def test_full_log_replay_matches_sequential(spark, data_dir, out_dir):
    assert_replay_matches_sequential(spark, data_dir, out_dir)


def test_rows_are_visible_only_between_creation_and_deletion(spark, deliver, out_dir):
    def make_dependent_requests():
        return [
            make_api_request("update_farmer", contact("6000000003"), farmer_id=2),
            make_api_request("get_farmer", farmer_id=3),
            make_api_request("create_produce", make_offer(farmer_id=2)),
            make_api_request("get_buyer", buyer_id=1),
            make_api_request("list_buyers", args={"commodity": "Test Root"}),
            make_api_request("create_requirement", BUYER_REQUIREMENT | {"buyer_id": 1}),
            make_api_request("get_produce", produce_id=2),
            make_api_request("delete_produce", produce_id=2),
        ]

    def make_registrations():
        return [
            make_api_request("create_farmer", contact("6000000002")),
            make_api_request("get_farmer", farmer_id=2),
            make_api_request("create_buyer", contact("6000000002", buyer_type="mill")),
        ]

    requests = (
        make_dependent_requests()
        + make_registrations()
        + make_dependent_requests()
        + make_registrations()
        + make_dependent_requests()
    )
    requests.append(
        make_api_request("update_farmer", contact("6000000003"), farmer_id=3)
    )
    tables = dict.fromkeys(ID_COLUMNS, []) | {
        "farmers": [contact("6000000001", farmer_id=1)],
        "produce": [
            make_offer(produce_id=1, farmer_id=1, harvest_date=date(2026, 1, 1))
        ],
    }
    assert_replay_matches_sequential(
        spark, deliver(api_requests=requests, **tables), out_dir
    )


@pytest.mark.parametrize("stretch, most_guesses", [(1000, 2), (45, 4)])
def test_new_id_dependency_chain_needs_one_iteration_per_chunk(
    stretch, most_guesses, spark, deliver, monkeypatch
):
    settle_calls = []
    original_settle = replay.settle_claims
    monkeypatch.setattr(
        replay,
        "settle_claims",
        lambda *args: settle_calls.append(1) or original_settle(*args),
    )
    monkeypatch.setattr(new_ids, "STEPS_PER_STRETCH", stretch)
    requests = []
    for i in range(2, 32):
        old_phone, new_phone = (
            str(base + i) for base in (6_000_000_000, 7_000_000_000)
        )
        requests += [
            make_api_request("create_farmer", contact(old_phone)),
            make_api_request("update_farmer", contact(new_phone), farmer_id=2 * i - 2),
            make_api_request("create_farmer", contact(old_phone)),
            make_api_request("update_farmer", contact(new_phone), farmer_id=1),
        ]
    input_dir = deliver(
        api_requests=requests, farmers=[contact("6000000001", farmer_id=1)]
    )
    requests_df, farmers_df = (
        read_table(spark, input_dir, name) for name in ("api_requests", "farmers")
    )
    outcomes_df = replay.replay_farmer_writes(
        replay.assign_steps(requests_df), farmers_df, new_ids_known=True
    )
    outcomes = [row.outcome for row in outcomes_df.sort("step").collect()]
    assert outcomes == ["CREATED", "UPDATED", "CREATED", "DATABASE_ERROR"] * 30
    assert len(settle_calls) <= most_guesses


def assert_settlement_matches_sequential(
    spark, initial_phones: dict, claims: list, **options
) -> None:
    current_phones = dict(initial_phones)
    expected = []
    for step, (owner, phone) in enumerate(claims, 1):
        granted = (
            current_phones.get(owner) == phone or phone not in current_phones.values()
        )
        expected.append((step, owner, phone, granted))
        if granted:
            current_phones[owner] = phone
    claims_table = pa.table(dict(zip(("step", "owner", "phone"), zip(*expected))))
    initial_table = pa.table(
        {"owner": list(initial_phones), "phone": list(initial_phones.values())}
    )
    settled_df = phones.settle_claims(
        *map(spark.createDataFrame, (claims_table, initial_table)), **options
    )
    assert_same_rows(collect_rows(settled_df), expected)


def test_long_rejection_chain_converges_in_few_passes(spark, monkeypatch):
    passes, original_judge = [], phones._judge
    monkeypatch.setattr(
        phones, "_judge", lambda *args: passes.append(1) or original_judge(*args)
    )
    initial_phones = {owner: f"phone {owner}" for owner in range(500)}
    assert_settlement_matches_sequential(
        spark, initial_phones, [(n, f"phone {n - 1}") for n in range(1, 500)]
    )
    assert len(passes) <= 20


def test_skewed_farmer_and_phone_keys_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(phones, "_PLAIN_PASSES", 1)
    rng = random.Random(4)
    claims = [
        (rng.choice([0, 0, 0, 1, 2, 3, 4]), f"phone {rng.randrange(7)}")
        for _ in range(400)
    ]
    assert_settlement_matches_sequential(
        spark, {0: "phone 0", 1: "phone 0", 2: "other"}, claims, block=100
    )


def test_later_passes_reevaluate_only_affected_claims(spark, monkeypatch):
    claim_counts, original_judge = [], phones._judge

    def judge_spy(events, block):
        claim_counts.append(events.filter("step > 0").count())
        return original_judge(events, block)

    monkeypatch.setattr(phones, "_judge", judge_spy)
    initial_phones = {owner: f"phone {owner}" for owner in range(400)}
    chained_claims = [(owner, f"phone {owner - 1}") for owner in (1, 2, 3, 4)]
    uncontested_claims = [(owner, f"new phone {owner}") for owner in range(100, 300)]
    transfer_claims = [(owner + 200, f"phone {owner}") for owner in range(100, 150)]
    assert_settlement_matches_sequential(
        spark, initial_phones, chained_claims + uncontested_claims + transfer_claims
    )
    assert claim_counts[0] == len(chained_claims) + 2 * len(transfer_claims)
    assert len(claim_counts) > 2 and max(claim_counts[1:]) <= len(chained_claims)
