"""Tests for malformed JSON bodies and the error messages for rejected API requests."""

import json

import pytest

from cropledger.marketplace import jobs
from cropledger.marketplace.calls import ID_COLUMNS
from cropledger.marketplace.refusals import REJECTED_OUTCOMES
from cropledger.sources.store import Store
from cropledger.streaming.jobs import stream_farmer_updates
from tests import one_by_one
from tests.odd_rows import MALFORMED_JSON_BODIES, make_api_request, contact, make_offer
from tests.support import collect_rows

FARMERS = [contact("6000000001", farmer_id=1), contact("6000000002", farmer_id=2)]


@pytest.mark.parametrize(
    "job, endpoint, table",
    [
        (jobs.register_farmers, "create_farmer", "create_farmer_rejected"),
        (jobs.update_farmers, "update_farmer", "update_farmer_rejected"),
        (jobs.replay_farmer_requests, "update_farmer", "farmer_outcomes"),
        (stream_farmer_updates, "update_farmer", "refused_farmer_changes"),
    ],
)
def test_malformed_json_is_rejected_without_modifying_farmers(
    job, endpoint, table, spark, deliver, out_dir
):
    requests = [
        make_api_request(endpoint, body, farmer_id=1) for body in MALFORMED_JSON_BODIES
    ]
    job(spark, deliver(api_requests=requests, farmers=FARMERS), out_dir)
    store = Store(spark, out_dir)
    rejected_rows = collect_rows(store.read(table).select("outcome", "error_fields"))
    assert rejected_rows == [("VALIDATION_ERROR", "body")] * len(requests)
    assert [
        row.asDict() for row in store.read("farmers").orderBy("farmer_id").collect()
    ] == FARMERS


def test_numeric_literals_in_string_fields_are_preserved(spark, deliver):
    body = json.dumps(contact("6000000003", location='Lane \\": 1.50', district="1e3"))
    body = body.replace('"Test Person"', "12.50").replace('"1e3"', "1e3")
    input_dir = deliver(
        api_requests=[make_api_request("create_farmer", body)], farmers=[]
    )
    created = jobs.register_farmers(spark, input_dir).first()
    assert (created.name, created.location, created.district) == (
        "12.50",
        'Lane \\": 1.50',
        "1e3",
    )


def test_each_rejection_reason_has_an_error_message(spark, deliver):
    cases = [
        (
            make_api_request("create_farmer", "[]"),
            "VALIDATION_ERROR",
            "bad_body",
            "body",
        ),
        (
            make_api_request("create_farmer", contact(" ", name="")),
            "VALIDATION_ERROR",
            "missing",
            "name,phone",
        ),
        (
            make_api_request("create_farmer", contact("")),
            "VALIDATION_ERROR",
            "missing",
            "phone",
        ),
        (
            make_api_request("create_farmer", contact("1")),
            "VALIDATION_ERROR",
            "invalid",
            "phone",
        ),
        (
            make_api_request("create_farmer", FARMERS[0]),
            "DUPLICATE_RESOURCE",
            "phone_taken",
            "phone",
        ),
        (
            make_api_request("update_farmer", FARMERS[0], farmer_id=2),
            "DATABASE_ERROR",
            "phone_taken",
            "phone",
        ),
        (
            make_api_request("update_farmer", FARMERS[0]),
            "NOT_FOUND",
            "unknown",
            "farmer_id",
        ),
        (
            make_api_request("create_produce", make_offer()),
            "NOT_FOUND",
            "unknown",
            "farmer_id",
        ),
        (
            make_api_request("create_produce", make_offer(crop="")),
            "VALIDATION_ERROR",
            "missing",
            "crop",
        ),
        (
            make_api_request("delete_produce", produce_id=0),
            "VALIDATION_ERROR",
            "invalid",
            "produce_id",
        ),
        (make_api_request("get_buyer"), "VALIDATION_ERROR", "invalid", "buyer_id"),
        (
            make_api_request("get_market_prices", market_id=1),
            "VALIDATION_ERROR",
            "missing",
            "commodity",
        ),
        (
            make_api_request("list_buyers", args={"verified": ""}),
            "VALIDATION_ERROR",
            "invalid",
            "verified",
        ),
        (make_api_request("no_such_endpoint"), "NOT_FOUND", "unknown", "endpoint"),
    ]
    requests = [case[0] for case in cases] + [
        make_api_request("get_farmer", farmer_id=1),
        make_api_request("list_markets"),
    ]
    tables = dict.fromkeys(ID_COLUMNS, []) | {"farmers": FARMERS}
    input_dir = deliver(
        api_requests=requests[::2], session_requests=requests[1::2], **tables
    )
    rejections = (
        jobs.explain_refused_requests(spark, input_dir).orderBy("request_id").collect()
    )
    assert [row[2:5] for row in rejections] == [case[1:] for case in cases]
    assert all(
        field in row.message
        for row in rejections
        for field in row.error_fields.split(",")
    )
    assert len({row.message for row in rejections}) == len(
        {row[3:5] for row in rejections}
    )
    assert rejections[3].message.endswith("Give ten digits, the first from 6 to 9.")


def test_rejections_from_both_logs_match_sequential_replay(spark, data_dir):
    outcomes, _ = one_by_one.replay(data_dir, logs=("api_requests", "session_requests"))
    expected = {
        request_id: code
        for request_id, (code, _) in outcomes.items()
        if code in REJECTED_OUTCOMES
    }
    rejections_df = jobs.explain_refused_requests(spark, data_dir)
    assert sorted(
        collect_rows(rejections_df.select("request_id", "outcome"))
    ) == sorted(expected.items())
    assert rejections_df.dropna().count() == len(expected)
