"""Builds changes to the category, customer and product dimensions from staged loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.hashing import change_hash
from starwright.functions.money import format_price, to_price
from starwright.functions.text import normalize_text, concat_null_as_empty
from starwright.operators.joins import lookup, measured
from starwright.operators.numbering import with_consecutive_keys
from starwright.operators.records import deduplicate_records, filter_valid_records
from starwright.operators.scd import (
    SCDConfig,
    type0_inserts,
    type1_changes,
    type2_changes,
)
from starwright.plans import staging
from starwright.plans.rules import CUSTOMER_ATTRIBUTES, DEFAULT_RULES, LoadRules
from starwright.schema import Table

# A staged product or user is identified by its id within its load.
DEDUP_KEY = ("id", "created_at")


def get_valid_records(
    staged: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate products or users by id and load, retaining ``columns`` (all by default).

    Null ids and ids with conflicting records are dropped.
    """
    return filter_valid_records(deduplicate_records(staged, DEDUP_KEY, columns))


def get_rejected_records(staged: DataFrame, table: Table) -> DataFrame:
    """Return quarantine rows for null ids, conflicting records and products without a category."""
    conflicts = deduplicate_records(staged, DEDUP_KEY, keep=()).filter("is_conflict")
    is_category_null = "category IS NULL" if "category" in table.columns else "false"
    rejects = staging.to_quarantine_schema(
        lookup(staged, measured(conflicts), DEDUP_KEY),
        load_ts="created_at",
        endpoint=f"'{staging.ENDPOINTS[table]}'",
        reason=f"""CASE WHEN id IS NULL THEN 'null_id' WHEN is_conflict THEN 'conflict'
                        WHEN {is_category_null} THEN 'null_category' END""",
        content=f"to_json(struct({', '.join(table.columns)}))",
    )
    return rejects.filter("reason IS NOT NULL")


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Map each normalized ``category_key`` to the lowest ``category_sk`` among its spellings."""
    grouped = categories.groupBy(normalize_text("category_name").alias("category_key"))
    return grouped.agg(F.expr("min(category_sk) AS category_sk"))


def build_category_changes(
    stored: DataFrame, staged_products: DataFrame, last_key: int
) -> DataFrame:
    """Build an insert per new category, using the spelling that sorts first in its earliest load."""
    first_occurrences = (
        staged_products.filter("category IS NOT NULL")
        .groupBy(normalize_text("category").alias("category_key"))
        .agg(
            F.expr(
                "min(struct(created_at, trim(category) AS category_name)) AS first_use"
            )
        )
    )
    existing_keys = stored.select(normalize_text("category_name").alias("category_key"))
    inserts = type0_inserts(
        existing_keys, first_occurrences, ["category_key"]
    ).selectExpr("first_use.*", "first_use.created_at AS load_ts", "true AS is_new")
    return with_consecutive_keys(
        inserts, "category_sk", ["load_ts", "category_name"], last_key
    )


def build_customer_records(
    users: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Derive the customer attributes and their hash from staged users."""
    number = F.expr("string(address_number)")
    suffix = F.lit(rules.address_suffix)
    customers = users.select(
        F.expr("string(id) AS customer_id"),
        concat_null_as_empty(" ", "name_first", "name_last").alias("full_name"),
        "username",
        "password" if rules.keep_passwords else F.expr("string(NULL) AS password"),
        "email",
        "phone",
        concat_null_as_empty(
            ", ", number, "address_street", "address_city", suffix
        ).alias("full_address"),
        concat_null_as_empty(
            ", ", "address_geolocation_lat", "address_geolocation_long"
        ).alias("geolocation"),
        F.expr("created_at AS load_ts"),
    )
    hash_columns = [
        name
        for name in CUSTOMER_ATTRIBUTES
        if rules.keep_passwords or name != "password"
    ]
    return customers.withColumn("data_hash", change_hash(*hash_columns))


def build_customer_changes(
    stored: DataFrame, users: DataFrame, last_key: int, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Build SCD Type 2 changes that expire and insert customer versions for valid staged ``users``."""
    tracked_columns = (
        CUSTOMER_ATTRIBUTES if rules.null_safe_customers else ("data_hash",)
    )
    scd_config = SCDConfig("customer_id", "customer_sk", tracked_columns)
    records = build_customer_records(users, rules)
    if not rules.keep_passwords:
        stored = staging.redact_passwords(stored)
    return type2_changes(
        stored, records, scd_config, last_key, rules.null_safe_customers
    )


def build_product_records(products: DataFrame) -> DataFrame:
    """Derive the product attributes, their hash and the ``category_key`` from staged products."""
    price = to_price("price")
    return products.select(
        F.expr("id AS product_id"),
        "title",
        price.alias("price"),
        "description",
        F.expr("image AS image_url"),
        "rating_rate",
        F.expr("cast(rating_count AS decimal(18,0)) AS rating_count"),
        change_hash("title", "category", format_price(price)).alias("data_hash"),
        normalize_text("category").alias("category_key"),
        F.expr("created_at AS load_ts"),
    )


def build_product_changes(
    stored: DataFrame,
    products: DataFrame,
    get_categories: Callable[[], DataFrame],
    last_key: int,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Build SCD Type 1 upserts for valid staged ``products`` that have a category.

    ``get_categories`` may block until this load's new categories are written. Unless the category
    key is tracked, it is called after change detection and only changed products are looked up.
    """

    def add_category_sk(df: DataFrame) -> DataFrame:
        return lookup(df, build_category_lookup(get_categories()), "category_key").drop(
            "category_key"
        )

    records = build_product_records(products.filter("category IS NOT NULL"))
    scd_config = SCDConfig("product_id", "product_sk", rules.tracked_product_columns)
    if "category_sk" in scd_config.tracked:
        return type1_changes(stored, add_category_sk(records), scd_config, last_key)
    return add_category_sk(type1_changes(stored, records, scd_config, last_key))


def _build_validity_periods(
    initial_state: DataFrame, changes: DataFrame, business_key: str
) -> DataFrame:
    """Union stored and changed rows, adding ``valid_from`` and ``valid_to`` per business key."""
    versions = initial_state.selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS valid_from"
    ).unionByName(changes.selectExpr(*initial_state.columns, "load_ts AS valid_from"))
    next_valid_from = (
        f"lead(valid_from) OVER (PARTITION BY {business_key} ORDER BY valid_from)"
    )
    return versions.selectExpr("*", f"{next_valid_from} AS valid_to")


def build_customer_periods(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Build validity periods for as-of lookups of ``customer_sk`` by ``customer_id``."""
    current_by_id = stored.filter("is_current").groupBy("customer_id")
    initial_state = current_by_id.agg(F.expr("max(customer_sk) AS customer_sk"))
    return _build_validity_periods(
        initial_state, changes.filter("is_new"), "customer_id"
    )


def build_product_periods(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Build validity periods for as-of lookups of ``product_sk`` and ``price`` by ``product_id``."""
    initial_state = stored.groupBy("product_id").agg(
        F.expr("min(product_sk) AS product_sk"),
        F.expr("min_by(price, product_sk) AS price"),
    )
    return _build_validity_periods(initial_state, changes, "product_id")
