"""Fuzz a copy of the sample tables with every kind of bad data that the landing process allows.

All injected values are synthetic.
"""

import json
import random
from datetime import date, datetime

from tallydock.sources.inputs import SCHEMAS
from tests.support.landing import LandingZone, read_table

_RESPONSE_COLUMNS = [
    "response_id",
    "run_id",
    "account",
    "endpoint",
    "fetched_at",
    "http_status",
]

# Non-nullable columns by table.
_NOT_NULL_COLUMNS = dict.fromkeys(
    ["order_responses", "supply_responses", "document_responses", "act_downloads"],
    _RESPONSE_COLUMNS,
) | {
    "order_status_log": ["order_id"],
    "stock_sheet": ["cells"],
    "seller_accounts": ["has_token"],
}

# Key columns of the tables that have a unique key.
_UNIQUE_KEYS = {
    "assembly_task": ["task_id"],
    "article": ["nm_id"],
    "stock_sheet": ["sheet_id", "row_idx"],
    "supplies_data": ["id"],
    "seller_accounts": ["account"],
}

_EDGE_CASE_VALUES = {
    bool: [True, False],
    int: [0, -1, 1, 2**31 - 1],
    str: [
        "",
        " ",
        "NaN",
        "None",
        "wild0",
        "WILD1 wild2",
        'it\'s "quoted" [x]\\',
        "a\nb",
        "😀",
        "～",
        "é",
    ],
    list: [[]],
    dict: [{}],
    date: [date(1970, 1, 1), date(2025, 9, 30), date(2100, 1, 1)],
    datetime: [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        *(datetime(2025, 9, day) for day in (2, 3, 15, 20, 24, 26, 30)),
        datetime(2025, 10, 1),
        datetime(2100, 1, 1),
    ],
}


class DataFuzzer:
    """Replaces values with null, an edge case or another row's value, at the given ``mutation_rate``."""

    def __init__(self, seed: int, mutation_rate: float = 0.08):
        self._chance = random.Random(seed)
        self._share = mutation_rate

    def copy(self, source_dir: str, landing: LandingZone) -> str:
        for name in SCHEMAS:
            source_rows = read_table(source_dir, name).to_pylist()
            if "response_id" in source_rows[0]:
                source_rows = list(
                    {row["response_id"]: row for row in source_rows}.values()
                )
            rows = [
                self._row(name, row, self._chance.choice(source_rows))
                for row in source_rows
            ]
            if name not in _UNIQUE_KEYS:
                rows += self._chance.choices(rows, k=len(rows) // 4)
            self._chance.shuffle(rows)
            landing.add(**{name: rows})
        return landing.path

    def _row(self, table: str, row: dict, other_row: dict) -> dict:
        mutated = dict(row)
        for column, value in row.items():
            if column == "body":
                mutated[column] = self._body(value)
            elif column not in (
                "response_id",
                "endpoint",
                *_UNIQUE_KEYS.get(table, ()),
            ):
                new_value = other_row[column] if self._strikes() else self._value(value)
                mutated[column] = (
                    value
                    if new_value is None and column in _NOT_NULL_COLUMNS.get(table, ())
                    else new_value
                )
        return mutated

    def _body(self, body: str | None) -> str | None:
        try:
            return json.dumps(
                self._inside(json.loads(body), in_body=True), ensure_ascii=False
            )
        except (TypeError, ValueError):
            return body

    def _value(self, value, in_body: bool = False):
        if value is not None and self._strikes():
            return self._chance.choice(
                [None, self._chance.choice(_EDGE_CASE_VALUES[type(value)])]
            )
        return self._inside(value, in_body)

    def _inside(self, value, in_body: bool):
        if isinstance(value, dict):
            fields = {
                name: self._value(child, in_body) for name, child in value.items()
            }
            return {
                name: child
                for name, child in fields.items()
                if child is not None or self._chance.random() < 0.5
            }
        # String arrays returned by the API never contain nulls.
        if isinstance(value, list) and not (
            in_body and all(isinstance(item, str) for item in value)
        ):
            return [self._value(item, in_body) for item in value]
        return value

    def _strikes(self) -> bool:
        return self._chance.random() < self._share
