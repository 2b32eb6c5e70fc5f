"""Builders for small test inputs. All names, contact details and passwords are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

from tests.row_by_row import build_customer_row, build_product_row, multiply_nullable

_payload_ids = count(1)


def load(load_number: int) -> datetime:
    """Return the timestamp of the n-th twice-daily load."""
    return datetime(2024, 3, 1) + timedelta(hours=12 * (load_number - 1))


def make_product(id, at=1, **overrides) -> dict:
    defaults = dict(
        title="Bag", price=10.0, description="canvas", category="bags", image="1.png"
    )
    return (
        dict(id=id, load_ts=load(at), rating=dict(rate=4.5, count=10))
        | defaults
        | overrides
    )


def make_user(id, at=1, **overrides) -> dict:
    geolocation = dict(lat="1.5", long="-2.5")
    defaults = dict(
        email=f"user{id}@example.com",
        username=f"user{id}",
        password="dummy",
        phone=f"555-01{id}",
        name=dict(firstname="ada", lastname="lee"),
        address=dict(
            city="elm",
            street="main st",
            number=7,
            zipcode="00001",
            geolocation=geolocation,
        ),
    )
    return dict(id=id, load_ts=load(at)) | defaults | overrides


def make_cart(id, *lines: tuple, at=1, **overrides) -> dict:
    products = [
        dict(product_id=product_id, quantity=quantity) for product_id, quantity in lines
    ]
    return (
        dict(id=id, user_id=1, date="2024-02-29", products=products, load_ts=load(at))
        | overrides
    )


def make_payload(endpoint: str, body, at=1) -> dict:
    """Build an API response row, serializing ``body`` as JSON unless it is already a string."""
    text = body if isinstance(body, str) else json.dumps(body)
    return dict(
        payload_id=next(_payload_ids), load_ts=load(at), endpoint=endpoint, body=text
    )


def make_notice(at, is_complete: bool, hours=0) -> dict:
    """Build a load status notice that arrives the given number of ``hours`` after the load."""
    timestamps = dict(load_ts=load(at), noticed_at=load(at) + timedelta(hours=hours))
    return dict(notice_id=next(_payload_ids), is_complete=is_complete, **timestamps)


def make_customer_version(
    customer_sk, customer_id, start: datetime, end=None, **overrides
) -> dict:
    keys = dict(customer_sk=customer_sk, customer_id=customer_id)
    return (
        keys | dict(start_date=start, end_date=end, is_current=end is None) | overrides
    )


def calendar_day(day: date) -> dict:
    date_parts = dict(
        day=day.day, month=day.month, year=day.year, quarter=(day.month + 2) // 3
    )
    return dict(date_id=day, is_weekend=day.weekday() >= 5, **date_parts)


class DirtyShopGenerator:
    """Generate dirty shop data with low-cardinality values to force collisions.

    Source data includes nulls in any field, duplicate and conflicting records, and entities that
    disappear or revert between loads. The initial warehouse has gaps, overlaps and orphaned keys.
    """

    LOADS = (1, 2, 3, 5, 6)

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def _one(self, *values):
        return None if self._random.random() < 0.06 else self._random.choice(values)

    def _product(self, id) -> dict:
        choose = self._one
        return dict(
            id=id,
            title=choose("a", "a|b", "", "null", "🎒"),
            price=choose(900.0, 2.5, 0.0, 1.00005, 12345678.9, 1e15, -3.0),
            description=choose("soft", "hard", "  "),
            category=choose(
                "Toys",
                "toys ",
                " TOYS",
                "toys\t",
                "",
                "Épicerie",
                "épicerie",
                "b|c",
                id,
            ),
            image=choose("1.png", "2.png"),
            rating=choose(dict(rate=choose(1.5, None), count=choose(3, None))),
        )

    def _user(self, id) -> dict:
        choose = self._one
        geolocation = dict(
            lat=choose("1.5", "-0.5", "90.0", "90.01", "n/a"),
            long=choose("-180", " 7 ", "1e1"),
        )
        address = dict(
            city=choose("elm", "Ås"),
            street=choose("main st", ""),
            number=choose(7, 8),
            zipcode=choose("001", "002"),
            geolocation=choose(geolocation),
        )
        return dict(
            id=id,
            email=choose(
                f"u{id}@example.com", f" U{self._random.randrange(300)}@example.com", ""
            ),
            username=choose("ada", "bo"),
            password=choose("dummy", "other dummy"),
            phone=choose(
                f"555-{id}", f"(555) {self._random.randrange(300)}", "000", "none"
            ),
            name=choose(
                dict(firstname=choose("ada", None), lastname=choose("lee", "Ng"))
            ),
            address=choose(address),
        )

    def _cart(self, id) -> dict:
        choose = self._one
        lines = [
            choose(
                dict(product_id=choose(1, *range(1, 34)), quantity=choose(1, 2, 0, -1))
            )
            for _ in range(self._random.randrange(5))
        ]
        raw_date = choose(
            *(
                "2024-02-28T23:30:00-05:00",
                "2024-02-28 01:00:00",
                "2024-03-10T02:30:00.5Z",
            ),
            *("2023-11-01", "2024-02-20", "2024-03-01", "2024-02-30", "soon"),
        )
        return dict(
            id=id,
            user_id=choose(1, *range(1, 34)),
            date=raw_date,
            products=choose(lines),
        )

    def _snapshots(self, make_record, ids, inclusion_probability: float) -> list[dict]:
        rows = []
        for id in ids:
            record = make_record(id)
            for load_number in self.LOADS:
                field = self._random.choice(list(record)[1:])
                modified = record | {field: make_record(id)[field]}
                load_records = self._random.choices(
                    [[record], [modified], [record, record], [record, modified]],
                    [5, 5, 1, 1],
                )[0]
                record = load_records[0]
                if self._random.random() < inclusion_probability:
                    rows += [
                        row | dict(load_ts=load(load_number)) for row in load_records
                    ]
        self._random.shuffle(rows)
        return rows

    def _as_sent(self, value, key=None):
        """Convert a record to the API format, randomly quoting, dropping or corrupting values."""
        api_field_names = dict(user_id="userId", product_id="productId")
        random_draw = self._random.random()
        if key and random_draw < 0.02:
            return "n/a"
        if isinstance(value, dict):
            retained_fields = (
                name
                for name in value
                if name != "load_ts" and self._random.random() > 0.02
            )
            return {
                api_field_names.get(name, name): self._as_sent(value[name], name)
                for name in retained_fields
            }
        if isinstance(value, list):
            return [self._as_sent(element, "element") for element in value]
        return (
            str(value)
            if isinstance(value, (int, float)) and random_draw < 0.15
            else value
        )

    def _payloads(self, snapshots: dict[str, list[dict]]) -> list[dict]:
        rows = [
            make_payload("users", '[{"id": 1', at=2),
            make_payload("carts", {"error": "busy"}, at=6),
        ]
        for load_number in self.LOADS:
            rows.append(
                make_payload(
                    "categories",
                    ["Toys", None, "", 5] if load_number % 2 else [],
                    load_number,
                )
            )
            for endpoint, records in snapshots.items():
                api_records = self._as_sent(
                    [row for row in records if row["load_ts"] == load(load_number)]
                )
                rows += [
                    make_payload(endpoint, api_records[n : n + 9], load_number)
                    for n in range(0, len(api_records), 9)
                ]
        return rows

    def _past(self) -> datetime:
        return datetime(2023, 11, 20) + timedelta(
            hours=12 * self._random.randrange(200)
        )

    def _versions(self, users: list[dict]) -> list[dict]:
        surrogate_keys, rows = count(1, 2), []
        for id in [None, *range(1, 21)]:
            start_dates = sorted(
                {self._past() for _ in range(self._random.randrange(1, 5))}
            )
            candidates = [record for record in users if record["id"] == id] or [
                self._user(id)
            ]
            for start, next_start in zip(start_dates, [*start_dates[1:], None]):
                end = self._random.choices([next_start, None, self._past()], [6, 1, 1])[
                    0
                ]
                attributes = build_customer_row(self._random.choice(candidates))
                rows.append(
                    attributes
                    | make_customer_version(
                        next(surrogate_keys), id and str(id), start, end
                    )
                )
                rows[-1]["is_current"] ^= self._random.random() < 0.1
        return rows

    def _catalog(self, products: list[dict]) -> list[dict]:
        rows = []
        for key, id in enumerate([None, None, "017", *map(str, range(1, 21))], start=1):
            candidates = [record for record in products if record["id"] == id] or [
                self._product(id)
            ]
            audit_fields = dict(created_at=self._past(), updated_at=self._past())
            keys = dict(product_sk=2 * key, category_sk=self._one(1, 2, 3, 4, 6))
            rows.append(
                build_product_row(self._random.choice(candidates)) | audit_fields | keys
            )
        return rows

    def _facts(self, max_customer_sk: int) -> tuple[list[dict], list[dict]]:
        choose, headers, items = self._one, [], []
        for cart_sk in range(1, 161):
            loaded_at = self._past()
            lines = [
                dict(
                    product_sk=choose(2, 4, 6, choose(*range(1, 47))),
                    quantity=choose(1, 2, -1),
                )
                | dict(price=choose(Decimal("2.5"), Decimal(7)))
                for _ in range(self._random.randrange(8))
            ]
            for line in lines:
                line["total"] = multiply_nullable(line["quantity"], line["price"])
            for load_index in range(self._random.choice([1, 1, 1, 2, 3])):
                audit_fields = dict(
                    created_at=min(loaded_at + timedelta(days=20 * load_index), load(0))
                )
                items += [
                    line | audit_fields | dict(cart_sk=choose(cart_sk))
                    for line in lines
                ]
            header = dict(
                cart_sk=cart_sk,
                cart_id=choose(str(cart_sk + 70)),
                customer_sk=choose(*range(1, max_customer_sk + 1, 2), 2),
                cart_date=choose(*[loaded_at.date()] * 30, date(2021, 12, 31)),
                total_items=choose(sum(line["quantity"] or 0 for line in lines)),
                total_value=choose(
                    sum((line["total"] or 0 for line in lines), Decimal(0))
                ),
            )
            if cart_sk % 23:
                headers.append(header)
        return headers, [
            item | dict(cart_item_sk=3 * n) for n, item in enumerate(items, start=1)
        ]

    def tables(self) -> dict[str, list[dict]]:
        products = self._snapshots(
            self._product, [None, "017", *map(str, range(1, 31))], 0.8
        )
        users = self._snapshots(self._user, [None, *range(1, 31)], 0.8)
        carts = self._snapshots(self._cart, [None, *range(1, 101)], 0.45)
        customer_versions = self._versions(users)
        headers, items = self._facts(customer_versions[-1]["customer_sk"])
        days = (date(2023, 11, 25) + timedelta(days=n) for n in range(90) if n % 17)
        category_names = {1: "toys", 2: None, 3: "Toys", 5: None, 6: "unused"}
        return dict(
            api_payloads=self._payloads(
                dict(products=products, users=users, carts=carts)
            ),
            product_snapshots=products,
            user_snapshots=users,
            cart_snapshots=carts,
            category_snapshots=[
                dict(
                    category_name=self._one("toys", " Toys", "", "unused", "x"),
                    load_ts=load(n),
                )
                for n in (1, 1, 2, 2, 2, 3, 4, 6)
            ],
            load_notices=[
                *(make_notice(load_number, False) for load_number in (1, 2, 2, 5, 6)),
                *(
                    make_notice(load_number, True, hours=14 - load_number)
                    for load_number in (1, 1, 2, 3, 6, 8.5)
                ),
            ],
            dim_date=list(map(calendar_day, days)),
            dim_category=[
                dict(category_sk=key, category_name=name, created_at=self._past())
                for key, name in category_names.items()
            ],
            dim_customer=customer_versions,
            dim_product=self._catalog(products),
            fact_cart=headers,
            fact_cart_item=items,
        )
