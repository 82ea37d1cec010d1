"""Named column rule presets that generate synthetic retail records for load tests."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from tillflow.schemas import AMOUNT_FEATURES, CATEGORIES
from tillflow.sources.synthetic import Choice, Digits, Range, Record, Rule, Sequence


class Preset(NamedTuple):
    """A set of column rules and the field to use as the message key."""

    key: str
    rules: Mapping[str, Rule]


def live_line_rules(
    description: Rule, customer_id: Rule, country: Rule
) -> dict[str, Rule]:
    """Build rules for live lines: one invoice per second, quantities and prices from 1 to 99."""
    return {
        "invoice_no": Sequence(10_000),
        "invoice_date": Sequence(1_621_059_481),
        "quantity": Range(1, 100),
        "unit_price": Range(1, 100),
        "description": description,
        "customer_id": customer_id,
        "country": country,
    }


# All presets sample from the same customers and articles so that their tables can be joined.
_CUSTOMER = Digits("", 4, 5)
_ARTICLE = Digits("ARTICLE ", 1, 3)
_COUNTRY = Choice(("Northland", "Eastland", "Southland", "Westland"))
_SHARD = Range(0, 8, "int")
_EACH_SECOND_OF_2024 = Sequence(1_704_067_200, type="timestamp")

PRESETS = {
    "category_entries": Preset(
        "description",
        {
            "entry_no": Sequence(),
            "description": _ARTICLE,
            "category": Range(0, len(CATEGORIES), "string"),
        },
    ),
    "invoice_lines": Preset(
        "customer_id",
        {
            "line_id": Sequence(),
            "shard": _SHARD,
            "arrived_at": _EACH_SECOND_OF_2024,
            "invoice_no": Sequence(1, type="string"),
            "stock_code": Digits("S", 3, 3),
            "description": _ARTICLE,
            "quantity": Range(-2, 25, "string"),
            "invoice_date": Choice(("2024-01-01 00:00:00", "1/1/2024 0:00")),
            "unit_price": Choice(("0.85", "2.50", "4.95", "12.00", "39.90")),
            "customer_id": _CUSTOMER,
            "country": _COUNTRY,
        },
    ),
    "live_lines": Preset(
        "customer_id",
        {
            "event_id": Sequence(),
            "shard": _SHARD,
            **live_line_rules(_ARTICLE, _CUSTOMER, _COUNTRY),
            "current_ts": Sequence(1_704_067_200_000, 1000),
        },
    ),
    "feature_pushes": Preset(
        "customer_id",
        {
            "push_id": Sequence(),
            "shard": _SHARD,
            "pushed_at": _EACH_SECOND_OF_2024,
            "customer_id": _CUSTOMER,
            "line_count": Range(1, 500),
            "invoice_date": _EACH_SECOND_OF_2024,
            **dict.fromkeys(AMOUNT_FEATURES, Range(0, 200, "double")),
            "quantity_canceled": Range(0, 20, "int"),
            "churn": Range(0, 2, "int"),
        },
    ),
    "quarantined_lines": Preset(
        "line_id",
        {
            "line_id": Sequence(),
            "reason": Choice(("bad_quantity", "bad_price"), draw="fault"),
            "customer_id": _CUSTOMER,
            "raw_line": Record(
                {
                    "description": _ARTICLE,
                    "quantity": Choice(("a dozen", "12"), draw="fault"),
                    "unit_price": Choice(("2.50", "2,50"), draw="fault"),
                }
            ),
        },
    ),
}


def resolve_rules(
    rules: Mapping[str, Rule] | None, preset: str | None
) -> Mapping[str, Rule]:
    """Return ``rules`` or the named preset's rules. Exactly one of the two must be given."""
    if (rules is None) == (preset is None):
        raise ValueError("give either rules or a preset, not both or neither")
    if rules is not None:
        return rules
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose from {sorted(PRESETS)}")
    return PRESETS[preset].rules
