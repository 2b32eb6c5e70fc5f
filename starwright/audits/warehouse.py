"""Integrity audits of the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_or_zero
from starwright.functions.text import normalize_text
from starwright.operators.integrity import count_keys, find_orphans
from starwright.operators.joins import lookup
from starwright.operators.sequences import OrderedGroups
from starwright.operators.unions import union_all
from starwright.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    FACT_CART,
    FACT_CART_ITEM,
    WAREHOUSE_TABLES,
    Table,
)
from starwright.session import materialize
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_table, read_tables, create_small_df

_KEY_RULES = Table("key_rules", dict(table_name="string", rule="string"))
OFFENDING_KEYS = Table(
    "offending_keys", dict(**_KEY_RULES.columns, key="string", occurrences="bigint")
)


def _read_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> dict[Table, DataFrame]:
    return dict(zip(WAREHOUSE_TABLES, read_tables(spark, data_dir, *WAREHOUSE_TABLES)))


def _iter_key_rules(
    tables: Mapping[Table, DataFrame],
) -> Iterator[tuple[Table, str, DataFrame]]:
    """Yield the table, rule name and key values to check for each key constraint."""
    for table, df in tables.items():
        yield table, "primary", df.select(*table.key)
        if table.unique:
            yield table, "unique", df.select(*table.unique)
    current_customers = tables[DIM_CUSTOMER].filter("is_current")
    yield DIM_CUSTOMER, "one_current", current_customers.select("customer_id")
    names = tables[DIM_CATEGORY].select(
        normalize_text("category_name").alias("category_name")
    )
    yield DIM_CATEGORY, "folded_name", names


def unique_key_violations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check every primary and unique key, and write the violations to ``offending_keys``."""
    rules = list(_iter_key_rules(_read_warehouse_tables(spark, data_dir)))
    key_counts = union_all(
        count_keys(keys, keys.columns).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{rule}' AS rule",
            "has_null",
            "occurrences",
            f"""if(occurrences > 1 OR has_null, to_json(struct({", ".join(keys.columns)})), NULL)
                AS key""",
        )
        for table, rule, keys in rules
    )
    # Aggregate each rule's valid keys into one row and materialize, so each table is counted once.
    summary = materialize(
        key_counts.groupBy(*_KEY_RULES.columns, "key", "has_null", "occurrences").agg(
            F.expr("count(*) AS keys")
        )
    )
    violations = summary.filter("if(has_null, rule = 'primary', occurrences > 1)")
    Store(spark, root).save(
        OFFENDING_KEYS, WriteMode.REPLACE, violations.select(*OFFENDING_KEYS.columns)
    )

    rule_rows = [dict(table_name=table.name, rule=rule) for table, rule, _ in rules]
    return (
        summary.unionByName(
            create_small_df(spark, _KEY_RULES, rule_rows), allowMissingColumns=True
        )
        .groupBy(*_KEY_RULES.columns)
        .agg(
            sum_or_zero("keys * occurrences").alias("rows_checked"),
            sum_or_zero("if(has_null, keys * occurrences, 0)").alias("null_keys"),
            sum_or_zero("if(NOT has_null AND occurrences > 1, keys, 0)").alias(
                "repeated_keys"
            ),
            sum_or_zero("if(NOT has_null, keys * (occurrences - 1), 0)").alias(
                "surplus_rows"
            ),
        )
        .selectExpr(
            "*", "repeated_keys = 0 AND (rule != 'primary' OR null_keys = 0) AS passed"
        )
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose foreign keys have no matching parent row."""
    relationships = [
        (child, parent) for child in WAREHOUSE_TABLES for parent in child.parents
    ]
    related_tables = list(
        dict.fromkeys(table for pair in relationships for table in pair)
    )
    tables = dict(zip(related_tables, read_tables(spark, data_dir, *related_tables)))
    return union_all(
        find_orphans(tables[child], tables[parent], parent.surrogate).selectExpr(
            f"'{child.name}' AS table_name",
            f"'{parent.surrogate}' AS column_name",
            f"{child.surrogate} AS row_sk",
            f"{parent.surrogate} AS missing_sk",
        )
        for child, parent in relationships
    )


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer's SCD2 versions are contiguous and end in a single current row."""
    versions = (
        read_table(spark, data_dir, DIM_CUSTOMER)
        .filter("customer_id IS NOT NULL")
        .select("customer_sk", "customer_id", "start_date", "end_date", "is_current")
    )
    histories = OrderedGroups.of(versions, "customer_id", ["start_date", "customer_sk"])
    with_next_version = histories.with_neighbour(versions, "next", ["start_date"], 1)
    customers = versions.groupBy("customer_id").agg(
        F.expr("bool_or(is_current) AS has_current")
    )
    issues = lookup(with_next_version, customers, "customer_id").selectExpr(
        "customer_sk",
        "customer_id",
        """stack(6,
            'gap',           end_date < next.start_date,
            'overlap',       next IS NOT NULL AND (end_date IS NULL OR end_date > next.start_date),
            'empty',         end_date <= start_date,
            'flag_mismatch', is_current != (end_date IS NULL),
            'stale_current', is_current AND next IS NOT NULL,
            'no_current',    next IS NULL AND NOT has_current
        ) AS (issue, applies)""",
    )
    return issues.filter("applies").select("customer_sk", "issue", "customer_id")


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cart headers that do not match their line items, flagging re-appended lines separately."""
    headers, items = read_tables(spark, data_dir, FACT_CART, FACT_CART_ITEM)
    per_load = (
        items.filter("cart_sk IS NOT NULL")
        .groupBy("cart_sk", "created_at")
        .agg(
            F.expr("count(*) AS lines"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("total").alias("value"),
        )
    )
    per_cart = per_load.groupBy("cart_sk").agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("count(*) AS loads"),
        F.expr("sum(units) AS line_items"),
        F.expr("sum(value) AS line_value"),
        F.expr("min_by(units, created_at) AS first_items"),
        F.expr("min_by(value, created_at) AS first_value"),
    )

    def build_match_condition(prefix: str) -> str:
        return f"""coalesce(total_items, 0) = {prefix}_items
                   AND coalesce(total_value, 0) = {prefix}_value"""

    metric_columns = ("line_count", "loads", "line_items", "line_value")
    return (
        headers.join(per_cart, "cart_sk", "left")
        .filter(f"loads IS NULL OR NOT ({build_match_condition('line')})")
        .selectExpr(
            "cart_sk",
            "cart_id",
            "total_items",
            "total_value",
            *(f"coalesce({name}, 0) AS {name}" for name in metric_columns),
            f"""CASE WHEN loads IS NULL THEN 'no_items'
                     WHEN {build_match_condition("first")} THEN 'reappended'
                     ELSE 'mismatch' END AS status""",
        )
    )
