"""Sequential reference implementation of the marketplace API, used to verify the batch replay."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

import pyarrow.parquet as pq

from cropledger.marketplace.calls import ID_COLUMNS
from cropledger.schemas import TABLE_SCHEMAS

_TABLE_BY_ENTITY = {
    "farmer": "farmers",
    "buyer": "buyers",
    "produce": "produce",
    "requirement": "buyer_requirements",
}
_INVALID = ("VALIDATION_ERROR", None)
_ABSENT = ("NOT_FOUND", None)


def replay(
    data_dir: str, endpoints=None, new_ids_known: bool = True, logs=("api_requests",)
) -> tuple[dict, dict]:
    """Replay requests in order; return (outcome, rows) by request ID and the final tables."""
    marketplace = _Marketplace(data_dir, new_ids_known)
    requests_by_id = {
        request["request_id"]: request
        for log in logs
        for request in _read_table(data_dir, log)
    }
    sorted_requests = sorted(
        requests_by_id.values(),
        key=lambda request: (request["received_at"], request["request_id"]),
    )
    selected_requests = (
        request
        for request in sorted_requests
        if not endpoints or request["endpoint"] in endpoints
    )
    return {
        request["request_id"]: marketplace.answer(request)
        for request in selected_requests
    }, marketplace.tables


class _Marketplace:
    def __init__(self, data_dir: str, new_ids_known: bool):
        self.tables = {
            name: {row[id_column]: row for row in _read_table(data_dir, name)}
            for name, id_column in ID_COLUMNS.items()
        }
        self._last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self._changeable = (
            self.tables["farmers"] if new_ids_known else set(self.tables["farmers"])
        )

    def answer(self, request: dict) -> tuple[str, list | None]:
        action, _, entity = request["endpoint"].partition("_")
        if entity in _TABLE_BY_ENTITY:
            return getattr(self, f"_{action}")(_TABLE_BY_ENTITY[entity], request)
        handler = getattr(self, f"_{request['endpoint']}", None)
        return (
            handler(request["args"] or {}, request["market_id"]) if handler else _ABSENT
        )

    def _create(self, table, request):
        if not (row := _validate_body(request["body"], table)):
            return _INVALID
        if "phone" in row and self._holders(table, row["phone"]):
            return "DUPLICATE_RESOURCE", None
        if any(
            id_column in row and row[id_column] not in self.tables[name]
            for name, id_column in ID_COLUMNS.items()
        ):
            return _ABSENT
        self._last_ids[table] += 1
        row |= {ID_COLUMNS[table]: self._last_ids[table], "verified": 0}
        self.tables[table][self._last_ids[table]] = {
            name: row[name] for name in TABLE_SCHEMAS[table]
        }
        return "CREATED", None

    def _update(self, table, request):
        farmer_id = request["farmer_id"]
        if not (row := _validate_body(request["body"], table)):
            return _INVALID
        if farmer_id not in self._changeable:
            return _ABSENT
        if farmer_id not in (self._holders(table, row["phone"]) or [farmer_id]):
            return "DATABASE_ERROR", None
        self.tables[table][farmer_id] = self.tables[table][farmer_id] | row
        return "UPDATED", None

    def _get(self, table, request):
        row_id = request[ID_COLUMNS[table]]
        if table != "farmers" and (row_id or 0) <= 0:
            return _INVALID
        return (
            ("FOUND", [self.tables[table][row_id]])
            if row_id in self.tables[table]
            else _ABSENT
        )

    def _delete(self, table, request):
        outcome, matched_rows = self._get(table, request)
        if matched_rows:
            del self.tables[table][request[ID_COLUMNS[table]]]
        return "DELETED" if matched_rows else outcome, None

    def _list_markets(self, query_params, _):
        return "OK", self._in_place("markets", query_params)

    def _list_buyers(self, query_params, _):
        rows = self._in_place("buyers", query_params)
        if (verified := query_params.get("verified")) is not None:
            if verified.lower() not in ("true", "false"):
                return _INVALID
            rows = [
                row
                for row in rows
                if row["verified"] == int(verified.lower() == "true")
            ]
        if commodity := query_params.get("commodity"):
            requirements = self.tables["buyer_requirements"].values()
            buyer_ids = {
                requirement["buyer_id"]
                for requirement in requirements
                if requirement["commodity"] == commodity
            }
            rows = [row for row in rows if row["buyer_id"] in buyer_ids]
        return "OK", rows

    def _get_market_prices(self, query_params, market_id):
        commodity = (query_params.get("commodity") or "").strip()
        try:
            date_from, date_to = (
                query_params.get(name) and _parse_date(query_params[name])
                for name in ("date_from", "date_to")
            )
        except ValueError:
            return _INVALID
        if (
            (market_id or 0) <= 0
            or not commodity
            or (date_from and date_to and date_from > date_to)
        ):
            return _INVALID
        if market_id not in self.tables["markets"]:
            return _ABSENT
        return "OK", [
            row
            for row in self.tables["market_prices"].values()
            if (row["market_id"], row["commodity"]) == (market_id, commodity)
            and (
                not date_from or (row["price_date"] and row["price_date"] >= date_from)
            )
            and (not date_to or (row["price_date"] and row["price_date"] <= date_to))
        ]

    def _in_place(self, table, query_params):
        location_filters = {
            name: query_params[name]
            for name in ("district", "state")
            if query_params.get(name)
        }
        return [
            row
            for row in self.tables[table].values()
            if location_filters.items() <= row.items()
        ]

    def _holders(self, table, phone):
        rows = self.tables[table].items()
        return [
            row_id
            for row_id, row in rows
            if (row["phone"] or "").strip() == phone.strip()
        ]


def _read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _parse_date(text: str):
    return datetime.strptime(text, "%Y-%m-%d").date()


def _validate_body(body: str | None, table: str) -> dict | None:
    field_types = {
        name: data_type
        for name, data_type in list(TABLE_SCHEMAS[table].items())[1:]
        if name != "verified"
    }
    try:
        payload = json.loads(body, parse_int=str, parse_float=str)
        return {
            name: _parse_field(name, data_type, payload[name])
            for name, data_type in field_types.items()
        }
    except (ValueError, TypeError, KeyError, AttributeError):
        return None


def _parse_field(name: str, data_type: str, raw_value: str):
    text = raw_value.strip()
    pattern = {"bigint": "0*[1-9][0-9]*", "double": "[-+.eE0-9]+"}.get(
        data_type, "(?s).+"
    )
    if not re.fullmatch("[6-9][0-9]{9}" if name == "phone" else pattern, text):
        raise ValueError(name)
    value = (
        {"bigint": int, "double": float, "date": _parse_date}[data_type](text)
        if data_type != "string"
        else raw_value
    )
    if data_type == "double" and (
        not 0 <= value < math.inf or (value == 0 and "quantity" in name)
    ):
        raise ValueError(name)
    return value
