"""Row-by-row Python reference implementation of the load rules, used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from copy import deepcopy
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from starwright.plans.rules import CUSTOMER_ATTRIBUTES, DEFAULT_RULES, LoadRules

SURROGATE_KEYS = dict(
    dim_category="category_sk",
    dim_customer="customer_sk",
    dim_product="product_sk",
    fact_cart="cart_sk",
    fact_cart_item="cart_item_sk",
)


def normalize_name(name: str | None) -> str | None:
    return None if name is None else name.strip(" ").lower()


def text(value) -> str | None:
    return None if value is None else str(value)


def nulls_last(*values) -> tuple:
    return tuple((value is None, value) for value in values)


def sum_or_null(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def multiply_nullable(quantity, price):
    return None if quantity is None or price is None else quantity * price


def md5(*fields) -> str | None:
    return (
        None if None in fields else hashlib.md5("|".join(fields).encode()).hexdigest()
    )


def parse_timestamp(value: str | None) -> datetime | None:
    try:
        return datetime.fromisoformat(value or "").replace(tzinfo=None)
    except ValueError:
        return None


def round_price(value: float | None) -> Decimal | None:
    if value is None or math.isnan(value) or abs(value) >= 1e14:
        return None
    return Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def build_product_row(record: dict) -> dict:
    price = round_price(record["price"])
    rating = record["rating"] or {}
    formatted_price = None if price is None else format(price.normalize(), "f")
    return dict(
        product_id=record["id"],
        title=record["title"],
        price=price,
        description=record["description"],
        image_url=record["image"],
        rating_rate=rating.get("rate"),
        rating_count=rating.get("count"),
        data_hash=md5(record["title"], record["category"], formatted_price),
    )


def build_customer_row(record: dict) -> dict:
    def get_string_fields(source: dict | None, *names: str) -> list[str]:
        return [text((source or {}).get(name)) or "" for name in names]

    address = record["address"] or {}
    customer = {
        name: record[name] for name in ("username", "password", "email", "phone")
    } | dict(
        customer_id=text(record["id"]),
        full_name=" ".join(get_string_fields(record["name"], "firstname", "lastname")),
        full_address=", ".join(
            [*get_string_fields(address, "number", "street", "city"), "Atlanta, USA"]
        ),
        geolocation=", ".join(
            get_string_fields(address.get("geolocation"), "lat", "long")
        ),
    )
    return customer | dict(
        data_hash=md5(*(customer[name] for name in CUSTOMER_ATTRIBUTES))
    )


def get_valid_records_by_id(records: list[dict]) -> dict[str, dict]:
    """Deduplicate by ID, dropping null IDs and IDs with conflicting records. Sort by string ID."""
    records_by_id = defaultdict(list)
    for record in records:
        if record["id"] is not None:
            records_by_id[str(record["id"])].append(record)
    return {
        id: group[0]
        for id, group in sorted(records_by_id.items())
        if group.count(group[0]) == len(group)
    }


class RowByRowWarehouse:
    def __init__(
        self, initial_tables: dict[str, list[dict]], rules: LoadRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.tables = {
            name: deepcopy(initial_tables.get(name, [])) for name in SURROGATE_KEYS
        }
        for item in self.tables["fact_cart_item"]:
            item.update(cart_id=None, line_no=None, product_id=None)

    def apply(self, snapshots: dict[str, list[dict]], load_ts: datetime) -> None:
        products, users, carts = (
            [
                row
                for row in snapshots[f"{entity}_snapshots"]
                if row["load_ts"] == load_ts
            ]
            for entity in ("product", "user", "cart")
        )
        lines = [
            record
            | dict(line_no=line_no)
            | (line or dict(product_id=None, quantity=None))
            for record in carts
            for line_no, line in enumerate(record["products"] or [])
        ]
        self._add_categories(products, load_ts)
        for record in get_valid_records_by_id(users).values():
            self._merge_customer(build_customer_row(record), load_ts)
        for record in get_valid_records_by_id(products).values():
            self._merge_product(record, load_ts)
        self._add_headers(lines, get_valid_records_by_id(products))
        self._add_items(lines, load_ts)

    def _insert(self, table: str, row: dict) -> None:
        next_key = (
            max(
                (existing[SURROGATE_KEYS[table]] for existing in self.tables[table]),
                default=0,
            )
            + 1
        )
        self.tables[table].append(row | {SURROGATE_KEYS[table]: next_key})

    def _find(self, table: str, column: str, value) -> dict:
        matches = (
            row
            for row in self.tables[table]
            if value is not None and row[column] == value
        )
        return next(matches, {})

    def _category_key(self, name: str) -> int | None:
        rows = self.tables["dim_category"]
        keys = (
            row["category_sk"]
            for row in rows
            if normalize_name(row["category_name"]) == normalize_name(name)
        )
        return min(keys, default=None)

    def _current(self, customer_id: str | None) -> dict:
        rows = self.tables["dim_customer"] if customer_id else []
        current_versions = (
            row
            for row in rows
            if row["is_current"] and row["customer_id"] == customer_id
        )
        return max(current_versions, key=lambda row: row["customer_sk"], default={})

    def _add_categories(self, products: list[dict], load_ts: datetime) -> None:
        names = {
            row["category"].strip(" ")
            for row in products
            if row["category"] is not None
        }
        for name in sorted(names):
            if self._category_key(name) is None:
                self._insert(
                    "dim_category", dict(category_name=name, created_at=load_ts)
                )

    def _merge_customer(self, customer: dict, load_ts: datetime) -> None:
        if current := self._current(customer["customer_id"]):
            hashes = (current["data_hash"], customer["data_hash"])
            if self.rules.null_safe_customers:
                has_changed = any(
                    current[name] != customer[name] for name in CUSTOMER_ATTRIBUTES
                )
            else:
                has_changed = None not in hashes and hashes[0] != hashes[1]
            if not has_changed:
                return
            current.update(end_date=load_ts, is_current=False)
        validity_period = dict(start_date=load_ts, end_date=None, is_current=True)
        self._insert("dim_customer", customer | validity_period)

    def _merge_product(self, record: dict, load_ts: datetime) -> None:
        if record["category"] is None:
            return
        row = build_product_row(record)
        row.update(
            category_sk=self._category_key(record["category"]), updated_at=load_ts
        )
        existing = self._find("dim_product", "product_id", record["id"])
        if not existing:
            self._insert("dim_product", row | dict(created_at=load_ts))
        elif any(
            existing[name] != row[name] for name in self.rules.tracked_product_columns
        ):
            existing.update(row)

    def _add_headers(self, lines: list[dict], products: dict[str, dict]) -> None:
        groups = defaultdict(list)
        for line in lines:
            if line["id"] is not None and text(line["product_id"]) in products:
                price = round_price(products[str(line["product_id"])]["price"])
                group_key = (
                    str(line["id"]),
                    line["user_id"],
                    parse_timestamp(line["date"]),
                )
                groups[group_key].append(
                    (multiply_nullable(line["quantity"], price), line["quantity"])
                )
        totals = [
            (
                cart_id,
                cart_ts and cart_ts.date(),
                user_id,
                *map(sum_or_null, zip(*measures)),
            )
            for (cart_id, user_id, cart_ts), measures in groups.items()
        ]
        for cart_id, cart_date, user_id, total_value, total_items in sorted(
            totals, key=lambda t: nulls_last(*t)
        ):
            if not self._find("fact_cart", "cart_id", cart_id):
                customer_sk = self._current(text(user_id)).get("customer_sk")
                header = dict(
                    cart_id=cart_id, customer_sk=customer_sk, cart_date=cart_date
                )
                self._insert(
                    "fact_cart",
                    header | dict(total_items=total_items, total_value=total_value),
                )

    def _add_items(self, lines: list[dict], load_ts: datetime) -> None:
        items = self.tables["fact_cart_item"]
        cart_sks_with_items = {item["cart_sk"] for item in items}
        loaded_cart_ids = {
            row["cart_id"]
            for row in self.tables["fact_cart"]
            if row["cart_sk"] in cart_sks_with_items
        }
        loaded_cart_ids |= {item["cart_id"] for item in items} | {None}
        incoming_items = [
            (text(line["id"]), line["line_no"], line["product_id"], line["quantity"])
            for line in lines
        ]
        for cart_id, line_no, product_id, quantity in sorted(
            incoming_items, key=lambda t: nulls_last(*t)
        ):
            if self.rules.new_carts_only and cart_id in loaded_cart_ids:
                continue
            product = self._find("dim_product", "product_id", text(product_id))
            item = dict(
                cart_id=cart_id,
                line_no=line_no,
                product_id=text(product_id),
                cart_sk=self._find("fact_cart", "cart_id", cart_id).get("cart_sk"),
                product_sk=product.get("product_sk"),
                quantity=quantity,
                price=product.get("price"),
                total=multiply_nullable(quantity, product.get("price")),
                created_at=load_ts,
            )
            self._insert("fact_cart_item", item)
