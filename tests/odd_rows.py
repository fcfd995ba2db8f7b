"""Edge-case rows for every rule. All names, phone numbers and malformed values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import count

_ids = count(2**33)
_BASE_TIMESTAMP = datetime(2026, 6, 1)

DIMENSION_VALUES = {
    "state": "Oddland",
    "district": "Edge",
    "market": "Corner Yard",
    "commodity": "Test Root",
    "variety": "Plain",
    "grade": "Prime",
}
RAW_PRICE = DIMENSION_VALUES | {
    "arrival_date": "5/3/2024",
    "min_price": "90",
    "max_price": "110",
    "modal_price": "100",
    "commodity_code": "9001",
}
CONTACT = {
    "name": "Test Person",
    "location": "Lane",
    "district": "Edge",
    "state": "Oddland",
}
MARKET_LISTING = {"market_name": "Corner Yard", "district": "Edge", "state": "Oddland"}
OFFER = {
    "crop": "Test Root",
    "quantity": 2,
    "unit": "kg",
    "expected_price": 0,
    "quality": "Any",
}
BUYER_REQUIREMENT = {
    "commodity": "Test Root",
    "required_quantity": 1,
    "unit": "kg",
    "offered_price": 5,
    "quality_requirement": "Any",
}
CSV_HEADER = (
    "State,District,Market,Commodity,Variety,Grade,"
    "Arrival_Date,Min_Price,Max_Price,Modal_Price,Commodity_Code"
)
CSV_LINE = ",".join(RAW_PRICE.values())
FARMER, BUYER, MARKET, PRODUCE = (next(_ids) for _ in range(4))


def make_raw_price(**overrides) -> dict:
    source_metadata = {
        "source_file": "odd.csv",
        "line_no": next(_ids),
        "received_at": _BASE_TIMESTAMP,
    }
    return source_metadata | RAW_PRICE | overrides


def record(
    price: float | None = 100.0, day: date | None = date(2024, 3, 5), **overrides
) -> dict:
    prices = dict.fromkeys(("min_price", "max_price", "modal_price"), price)
    other_fields = {
        "arrival_date": day,
        "commodity_code": 9001,
        "loaded_at": _BASE_TIMESTAMP,
    }
    return (
        {"record_id": next(_ids)} | DIMENSION_VALUES | prices | other_fields | overrides
    )


def make_forecast(
    model: str, actual, predicted, day: date | None = date(2025, 2, 1), **overrides
) -> dict:
    prices = {"actual_price": actual, "predicted_price": predicted, "arrival_date": day}
    return (
        {"forecast_id": next(_ids), "model_name": model}
        | DIMENSION_VALUES
        | prices
        | overrides
    )


def make_price_request(**overrides) -> dict:
    request_fields = {
        "request_id": next(_ids),
        "requested_at": _BASE_TIMESTAMP,
        "price_date": "2028-12-31",
    }
    return request_fields | DIMENSION_VALUES | overrides


def make_api_request(
    endpoint: str, body: dict | str | None = None, minute: int = 0, **columns
) -> dict:
    return {
        "request_id": next(_ids),
        "received_at": _BASE_TIMESTAMP + timedelta(minutes=minute),
        "endpoint": endpoint,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | columns


def contact(phone, **overrides) -> dict:
    return CONTACT | {"phone": phone} | overrides


def make_offer(**overrides) -> dict:
    return OFFER | {"farmer_id": FARMER, "harvest_date": "2026-1-5"} | overrides


def _make_market_price(day: date | None, **overrides) -> dict:
    key_fields = {"market_id": MARKET, "commodity": "Test Root", "price_date": day}
    return {"price_id": next(_ids), "modal_price": 100.0} | key_fields | overrides


def _make_market_prices_request(**query_params) -> dict:
    return make_api_request(
        "get_market_prices",
        market_id=MARKET,
        args={"commodity": "Test Root"} | query_params,
    )


FILES = {
    "odd/plain.csv": [
        CSV_HEADER,
        CSV_LINE,
        "",
        CSV_HEADER,
        " \t",
        "Oddland,Edge",
        CSV_LINE + ",more",
        ",,",
        CSV_LINE,
    ],
    "odd/a b+c%20é.csv": [
        '\N{ZERO WIDTH NO-BREAK SPACE}"Note",'
        + CSV_HEADER.replace("n_P", "n_x0020_P")
        + ",State",
        '#1,Oddland,"Edge, East","The ""Old"" Yard",Test Root,"", ,2024-3-5,9e1,110,1e2,7.0,other',
    ],
    "odd/lower.csv": [
        CSV_HEADER.replace("State", "state").replace(",Grade", ", Grade"),
        CSV_LINE,
    ],
    "odd/late_header.csv": ["", CSV_HEADER, CSV_LINE],
    "odd/only_header.csv": [CSV_HEADER],
    "odd/notes.txt": ["nothing to load"],
    "odd/not_clean_market_prices.csv": [CSV_HEADER, CSV_LINE.replace("Plain", "Other")],
}

_NUMBERS = [
    "1e2",
    "+100.",
    ".1e3",
    "1e999",
    "NaN",
    "inf",
    "100f",
    "0x64",
    "1,00",
    "1_00",
    "-0",
    "",
]
_DATES = [
    "05-03-2024",
    "2024-3-5",
    "5/3-2024",
    "29/2/2024",
    "29/2/2023",
    "5/3/24",
    "2024",
    " ",
]
_CODES = ["9001.0", "9001.5", "2147483647", "2147483648", "-2147483648", " ", None]
_PADDING = [
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
    "\N{ZERO WIDTH SPACE}",
]
_BODIES = [
    None,
    "",
    "{}",
    " { } ",
    "[]",
    "null",
    "7",
    '"text"',
    '{"name": "cut',
    "{'name': 'x'}",
]
_VALID_BODY = json.dumps(contact("6000000008"))
MALFORMED_JSON_BODIES = [
    *(
        _VALID_BODY + suffix
        for suffix in ('], "x": [{}', "]}", "}", ', "x": {}', ", {}")
    ),
    f'{_VALID_BODY}], "values": [{_VALID_BODY}',
    *(
        _VALID_BODY.replace('"Test Person"', token)
        for token in ("NaN", "-Infinity", "01", "1.", "-")
    ),
    _VALID_BODY.replace("}", ', "extra": [NaN]}'),
]
_PHONES = [
    "5000000001",
    "600000001",
    "60000000012",
    "६०००००००००",
    "6000000001\nx",
    " ",
    None,
]
_COMMODITY_INPUTS = ["TEST ROOT", "test root", "épi root", "", None]
_DATE_INPUTS = [" 2024-2-29\t", "2023-2-29", "5/3/2024", None]
_CONFLICTING_PHONES = [6000000001, " 6000000002", 6000000002]
_PRICE_DAYS = [date(2023, 1, 1), date(2023, 2, 1), date(2023, 2, 1), None]
_DUPLICATE_API_REQUEST = make_api_request("create_farmer", contact("6000000009"))
_DUPLICATE_PRICE_REQUEST = make_price_request()

EDGE_CASE_ROWS = {
    "price_file_lines": [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in FILES.items()
        for line_no, text in enumerate(lines, 1)
    ],
    "raw_prices": [
        *(
            make_raw_price(source_file=name)
            for name in ("é.csv", "b.csv", "Z.csv", "Z.csv")
        ),
        *(make_raw_price(modal_price=text) for text in _NUMBERS),
        *(make_raw_price(arrival_date=text) for text in _DATES),
        *(make_raw_price(commodity_code=text) for text in _CODES),
        *(
            make_raw_price(market=f"{pad}Corner Yard{pad}", min_price=f"90{pad}")
            for pad in _PADDING
        ),
        *(
            make_raw_price(arrival_date=f"{pad}5/3/2024{pad}", variety=pad)
            for pad in _PADDING
        ),
        make_raw_price(variety=None, grade="Plain"),
        make_raw_price(variety="Plain", grade=None),
        make_raw_price(state=" "),
        make_raw_price(min_price="101"),
        make_raw_price(
            min_price="100",
            max_price="100",
            arrival_date="6/3/2024",
            commodity_code=None,
        ),
        make_raw_price(**dict.fromkeys(RAW_PRICE)),
    ],
    "price_records": [
        *(
            record(price)
            for price in (10.0, 9.99, 1e5, 100000.01, 0.0, -0.0, -5.0, None, 100.0)
        ),
        *(record(100.0 + month, date(2023, month, 1)) for month in (1, 2, 3, 7, 12)),
        *(record(7.0, commodity="Fixed Root", commodity_code=None) for _ in range(4)),
        record(day=date(2024, 3, 6), commodity_code=None),
        record(day=date(2024, 1, 31), state="Elsewhere"),
        record(day=date(2024, 12, 31), commodity_code=9002),
        record(day=date(2023, 1, 9), loaded_at=datetime(2026, 7, 1)),
        record(day=date(2023, 8, 9), commodity_code=None),
        record(day=date(2025, 1, 1), market="New Yard"),
        record(day=date(2027, 1, 1), variety=None),
        record(day=None),
        record(commodity="a_b", market="c"),
        record(200.0, commodity="a", market="b_c"),
        record(commodity="TEST ROOT", commodity_code=None, market=" Corner Yard"),
        record(commodity="ÉPI Root", grade=""),
        record(commodity='Line\nBreak, "Root"', variety="Unknown"),
        record(commodity=""),
        record(**dict.fromkeys(DIMENSION_VALUES)),
    ],
    "forecast_log": [
        *(make_forecast("flat", 1000.0, 1500.0) for _ in range(2)),
        *(
            make_forecast("edges", price, price - 1000)
            for price in (1000.0, 5000.0, 1e5, 100000.5)
        ),
        make_forecast("edges", 50.0, 50.0, None, commodity=None),
        make_forecast("only_high", 2e5, 0.0, date(2026, 1, 1)),
        make_forecast("unscored", 0.0, 1.0),
        make_forecast("unscored", 1.0, None),
    ],
    "prediction_requests": [
        _DUPLICATE_PRICE_REQUEST,
        _DUPLICATE_PRICE_REQUEST,
        *(make_price_request(commodity=name) for name in _COMMODITY_INPUTS),
        *(make_price_request(price_date=text) for text in _DATE_INPUTS),
        make_price_request(
            market="\tCORNER yard ", variety=" ", grade="", state="Nowhere"
        ),
    ],
    "markets": [
        *(MARKET_LISTING | {"market_id": id_} for id_ in (MARKET, next(_ids))),
        {"market_id": next(_ids), "district": "", "state": "Oddland"},
        {"market_id": -1},
    ],
    "market_prices": [
        *(_make_market_price(day) for day in _PRICE_DAYS),
        _make_market_price(date(2023, 10, 1), commodity=" Test Root"),
        _make_market_price(date(2023, 1, 1), market_id=None),
        _make_market_price(date(2023, 1, 1), market_id=-1, commodity=None),
    ],
    "farmers": [
        contact(" 6000000001", farmer_id=FARMER),
        contact("6000000001\t", farmer_id=next(_ids)),
        contact(" ", farmer_id=-1),
        contact("", farmer_id=-2),
    ],
    "buyers": [
        contact("6000000001", buyer_id=BUYER, verified=1),
        contact(None, buyer_id=next(_ids), verified=2),
        contact(None, buyer_id=-1, verified=None, district=""),
    ],
    "buyer_requirements": [
        BUYER_REQUIREMENT
        | {"requirement_id": next(_ids), "buyer_id": buyer_id, "commodity": commodity}
        for buyer_id in (BUYER, BUYER, -1, -7)
        for commodity in ("Test Root", "")
    ],
    "produce": [
        make_offer(produce_id=PRODUCE, harvest_date=date(2026, 1, 5)),
        make_offer(produce_id=-1, harvest_date=date(2026, 1, 5), farmer_id=-7),
    ],
    "api_requests": [
        _DUPLICATE_API_REQUEST,
        _DUPLICATE_API_REQUEST,
        *(make_api_request("create_farmer", body) for body in _BODIES),
        *(make_api_request("create_farmer", contact(phone)) for phone in _PHONES),
        *(
            make_api_request("create_farmer", contact(phone))
            for phone in _CONFLICTING_PHONES
        ),
        make_api_request(
            "create_farmer", json.dumps(contact("6000000003")) + " trailing"
        ),
        make_api_request("create_farmer", json.dumps(contact("6000000003")) * 2),
        make_api_request("create_farmer", json.dumps([contact("6000000003")])),
        make_api_request("create_farmer", {"other": 1}),
        make_api_request(
            "create_farmer", contact("6000000004", malformed="just a member")
        ),
        make_api_request("create_buyer", contact("6000000001", buyer_type="mill")),
        make_api_request("create_buyer", contact("6000000002", buyer_type=" mill ")),
        make_api_request(
            "update_farmer", contact("6000000005"), minute=2, farmer_id=FARMER
        ),
        make_api_request(
            "update_farmer", contact("6000000006"), minute=1, farmer_id=FARMER
        ),
        make_api_request("update_farmer", contact("bad"), minute=3, farmer_id=FARMER),
        make_api_request("update_farmer", contact("6000000007")),
        *(
            make_api_request("create_produce", make_offer(quantity=text))
            for text in (*_NUMBERS, 0, True, [1])
        ),
        *(
            make_api_request("create_produce", make_offer(harvest_date=text))
            for text in _DATES
        ),
        *(
            make_api_request("create_produce", make_offer(farmer_id=id_))
            for id_ in (f"0{FARMER}", -1, 1.0, "9" * 30)
        ),
        make_api_request(
            "create_produce",
            make_offer(quantity=-1, expected_price=-1, unit=" ", crop=None),
        ),
        *(
            make_api_request(
                "create_requirement", BUYER_REQUIREMENT | {"buyer_id": id_}
            )
            for id_ in (BUYER, BUYER, 0, 7**20)
        ),
        *(
            make_api_request("delete_produce", produce_id=id_)
            for id_ in (PRODUCE, PRODUCE, -1, None)
        ),
        *(
            make_api_request("get_produce", produce_id=id_)
            for id_ in (PRODUCE, -1, None)
        ),
        *(make_api_request("get_farmer", farmer_id=id_) for id_ in (FARMER, -1, None)),
        *(make_api_request("get_buyer", buyer_id=id_) for id_ in (BUYER, -1, None)),
        *(
            make_api_request(endpoint)
            for endpoint in ("list_markets", "list_buyers", "get_market_prices")
        ),
        make_api_request("list_markets", args={"district": "", "state": "Oddland"}),
        *(
            make_api_request("list_buyers", args={"verified": text})
            for text in ("TRUE", "False", "", " true")
        ),
        make_api_request(
            "list_buyers", args={"commodity": "Test Root", "state": "Oddland"}
        ),
        _make_market_prices_request(),
        _make_market_prices_request(commodity=" Test Root", date_from=""),
        _make_market_prices_request(date_from="2023-2-1", date_to="2023-10-1"),
        _make_market_prices_request(date_from="2023-10-1", date_to="2023-2-1"),
        _make_market_prices_request(date_to="2023-1-1"),
        _make_market_prices_request(date_to=" 2023-1-1"),
        make_api_request("no_such_endpoint"),
    ],
    "session_requests": [_DUPLICATE_API_REQUEST],
}
