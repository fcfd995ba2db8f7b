"""Tests for idempotency and failure recovery of the marketplace jobs."""

from datetime import date

import pytest

from cropledger.marketplace import jobs, writes
from cropledger.sources.store import Store
from tests.odd_rows import make_api_request, contact, make_offer, record
from tests.support import assert_same_rows, collect_rows

STORED_FARMERS = [contact("6000000001", farmer_id=7)]


def read_phones_by_id(spark, out_dir) -> dict[int, str]:
    rows = collect_rows(
        Store(spark, out_dir).read("farmers").select("farmer_id", "phone")
    )
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_registrations_are_applied_once_across_runs(spark, deliver, out_dir):
    first_batch = [
        make_api_request("create_farmer", contact("6000000002")),
        make_api_request("create_farmer", contact("1", name="")),
    ]
    input_dir = deliver(farmers=STORED_FARMERS, api_requests=first_batch)
    outcomes = [
        collect_rows(jobs.register_farmers(spark, input_dir, out_dir)) for _ in range(2)
    ]
    assert_same_rows(*outcomes)

    second_batch = [
        make_api_request("create_farmer", contact(phone))
        for phone in ("6000000002", "6000000003")
    ]
    jobs.register_farmers(
        spark, deliver(api_requests=first_batch + second_batch), out_dir
    )
    assert read_phones_by_id(spark, out_dir) == {
        7: "6000000001",
        8: "6000000002",
        9: "6000000003",
    }
    rejected_df = Store(spark, out_dir).read("create_farmer_rejected")
    assert_same_rows(
        collect_rows(rejected_df.select("outcome", "error_fields", "faults")),
        [
            ("VALIDATION_ERROR", "name", ["name", "phone"]),
            ("DUPLICATE_RESOURCE", "phone", []),
        ],
    )


def test_rerun_recovers_from_partial_failure(spark, deliver, out_dir, monkeypatch):
    input_dir = deliver(
        farmers=[],
        api_requests=[make_api_request("create_farmer", contact("6000000002"))],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(writes, "created_rows", lambda *_: 1 / 0)
        jobs.register_farmers(spark, input_dir, out_dir)
    jobs.register_farmers(spark, input_dir, out_dir)
    assert read_phones_by_id(spark, out_dir) == {1: "6000000002"}


def test_late_arriving_update_does_not_overwrite_newer_update(spark, deliver, out_dir):
    def make_update(phone, minute, farmer_id=7):
        return make_api_request(
            "update_farmer", contact(phone), minute, farmer_id=farmer_id
        )

    requests = [
        make_update("6000000005", 5),
        make_update("bad", 6),
        make_update("6000000006", 7, farmer_id=99),
    ]
    jobs.update_farmers(
        spark, deliver(farmers=STORED_FARMERS, api_requests=requests), out_dir
    )
    jobs.update_farmers(
        spark, deliver(api_requests=[make_update("6000000004", 4)]), out_dir
    )
    assert read_phones_by_id(spark, out_dir) == {7: "6000000005"}
    rejected_df = Store(spark, out_dir).read("update_farmer_rejected").select("outcome")
    assert sorted(collect_rows(rejected_df)) == [("NOT_FOUND",), ("VALIDATION_ERROR",)]


def test_jobs_share_state_through_output_dir(spark, deliver, out_dir):
    input_dir = deliver(
        farmers=STORED_FARMERS,
        produce=[make_offer(produce_id=1, farmer_id=7, harvest_date=date(2026, 1, 1))],
        api_requests=[
            make_api_request("create_farmer", contact("6000000002")),
            make_api_request("create_produce", make_offer(farmer_id=8)),
            make_api_request("delete_produce", produce_id=2),
        ],
    )
    for job in (jobs.register_farmers, jobs.submit_produce, jobs.delete_produce):
        job(spark, input_dir, out_dir)
    assert [
        row.outcome for row in jobs.delete_produce(spark, input_dir, out_dir).collect()
    ] == ["DELETED"]

    jobs.submit_produce(
        spark,
        deliver(
            api_requests=[make_api_request("create_produce", make_offer(farmer_id=8))]
        ),
        out_dir,
    )
    produce_df = Store(spark, out_dir).read("produce").select("produce_id", "farmer_id")
    assert sorted(collect_rows(produce_df)) == [
        (1, 7),
        (3, 8),
    ], "a deleted id is not given out again"


def test_load_market_prices_assigns_new_ids_and_is_idempotent(spark, deliver, out_dir):
    input_dir = deliver(
        markets=[
            {
                "market_id": 4,
                "market_name": "Corner Yard",
                "district": "Edge",
                "state": "Oddland",
            }
        ],
        market_prices=[{"price_id": 10}],
        price_records=[record(100.0), record(200.0), record(300.0, date(2024, 3, 6))],
    )
    jobs.load_market_prices(spark, input_dir, out_dir)
    assert {
        row.outcome
        for row in jobs.load_market_prices(spark, input_dir, out_dir).collect()
    } == {"present"}
    prices_df = (
        Store(spark, out_dir).read("market_prices").select("price_id", "modal_price")
    )
    assert sorted(collect_rows(prices_df)) == [(10, None), (11, 100), (12, 300)]
