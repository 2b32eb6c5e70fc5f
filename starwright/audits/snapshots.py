"""Consistency audits of decoded snapshots: within a load, across loads and against the warehouse.

Warehouse tables are read from the live store at ``root`` if given, otherwise from ``data_dir``.
Windows run over deduplicated or aggregated rows, so a partition has at most one row per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import parse_timestamp_ntz
from starwright.functions.text import normalize_text
from starwright.operators.joins import lookup
from starwright.operators.profile import profile
from starwright.operators.records import (
    count_variants,
    deduplicate_records,
    filter_valid_records,
)
from starwright.operators.unions import union_all
from starwright.plans.feeds import collect_load_timestamps
from starwright.schema import (
    CART_SNAPSHOTS,
    CATEGORY_SNAPSHOTS,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    PRODUCT_SNAPSHOTS,
    TIMESTAMP_TYPE,
    USER_SNAPSHOTS,
    Table,
)
from starwright.session import JobPool, materialize
from starwright.sources.store import WriteMode, Store
from starwright.sources.tables import read_table, read_tables, create_small_df

ENTITIES = {
    "product": PRODUCT_SNAPSHOTS,
    "user": USER_SNAPSHOTS,
    "cart": CART_SNAPSHOTS,
}

CONFLICTING_RECORDS = Table(
    "conflicting_records",
    dict(entity="string", load_ts=TIMESTAMP_TYPE, record_id="string", content="string"),
)
_LOAD_SEQUENCE = Table(
    "load_sequence",
    dict(
        load_ts=TIMESTAMP_TYPE,
        previous_load=TIMESTAMP_TYPE,
        next_load=TIMESTAMP_TYPE,
        later_loads="int",
    ),
)

_PRODUCT_FIELDS = (
    "category",
    "description",
    "image",
    "price",
    "rating.count",
    "rating.rate",
    "title",
)


def _build_load_sequence(snapshots: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per load with its previous and next load, plus the total load count."""
    loads = collect_load_timestamps([snapshots])
    neighbours = zip([None, *loads], loads, [*loads[1:], None])
    rows = [
        dict(
            load_ts=load_ts,
            previous_load=prev_ts,
            next_load=next_ts,
            later_loads=len(loads) - position,
        )
        for position, (prev_ts, load_ts, next_ts) in enumerate(neighbours, start=1)
    ]
    return create_small_df(snapshots.sparkSession, _LOAD_SEQUENCE, rows), len(loads)


def snapshot_key_conflicts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find duplicate or null ids in each load, distinguishing exact duplicates from conflicts.

    The records of conflicting ids are written to ``conflicting_records``.
    """
    snapshots = dict(zip(ENTITIES, read_tables(spark, data_dir, *ENTITIES.values())))

    def find_key_violations(entity: str) -> DataFrame:
        key_counts = count_variants(snapshots[entity], ["load_ts", "id"])
        return key_counts.filter("records > 1 OR id IS NULL").selectExpr(
            f"'{entity}' AS entity",
            "load_ts",
            "string(id) AS record_id",
            "records",
            "variants",
            """CASE WHEN id IS NULL THEN 'null_id' WHEN variants = 1 THEN 'repeat'
                    ELSE 'conflict' END AS kind""",
        )

    violations = materialize(union_all(map(find_key_violations, ENTITIES)))

    def get_conflicting_records(entity: str) -> DataFrame:
        records = snapshots[entity].selectExpr(
            f"'{entity}' AS entity",
            "load_ts",
            "string(id) AS record_id",
            "struct(*) AS record",
        )
        conflict_keys = violations.filter(f"entity = '{entity}' AND kind = 'conflict'")
        matched = records.join(conflict_keys, ["load_ts", "record_id"], "left_semi")
        return matched.selectExpr(
            "entity", "load_ts", "record_id", "to_json(record) AS content"
        )

    conflicts = union_all(map(get_conflicting_records, ENTITIES))
    Store(spark, root).save(CONFLICTING_RECORDS, WriteMode.REPLACE, conflicts)
    return violations


def _find_unmatched_ids(
    entity: str, references: DataFrame, records: DataFrame, warehouse_ids: DataFrame
) -> DataFrame:
    """Return ids in ``references`` with no match in ``records`` on ``id`` and ``load_ts``."""
    referenced_ids = references.selectExpr(
        "load_ts", "string(id) AS missing_id", "false AS is_record"
    )
    occurrences = referenced_ids.union(
        records.selectExpr("load_ts", "string(id)", "true")
    )
    per_load = (
        occurrences.filter("missing_id IS NOT NULL")
        .groupBy("missing_id", "load_ts")
        .agg(
            F.expr("count_if(NOT is_record) AS mentions"),
            F.expr("bool_or(is_record) AS is_sent"),
        )
    )
    next_arrival_expr = """min(if(is_sent, load_ts, NULL))
                   OVER (PARTITION BY missing_id ORDER BY load_ts DESC)"""
    existing_ids = (
        warehouse_ids.toDF("missing_id").distinct().selectExpr("*", "true AS is_stored")
    )
    return (
        per_load.selectExpr("*", f"{next_arrival_expr} AS arrives_at")
        .filter("NOT is_sent")
        .join(existing_ids, "missing_id", "left")
        .selectExpr(
            "load_ts",
            f"'{entity}' AS entity",
            "missing_id",
            "mentions",
            "is_stored IS NOT NULL AS in_warehouse",
            "arrives_at",
        )
    )


def snapshot_orphans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find users and products that carts reference but that are missing from the same load.

    Also reports whether each id exists in the warehouse and the next load that contains it.
    """
    products, users, carts, dim_customer, dim_product = read_tables(
        spark, data_dir, *ENTITIES.values(), DIM_CUSTOMER, DIM_PRODUCT, root=root
    )
    user_refs = carts.selectExpr("load_ts", "user_id AS id")
    product_refs = carts.selectExpr("load_ts", "explode(products.product_id) AS id")
    return _find_unmatched_ids(
        "user", user_refs, users, dim_customer.select("customer_id")
    ).union(
        _find_unmatched_ids(
            "product", product_refs, products, dim_product.select("product_id")
        )
    )


def category_list_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile each load's category list with its product categories and the warehouse."""
    categories, products, dim_category = read_tables(
        spark, data_dir, CATEGORY_SNAPSHOTS, PRODUCT_SNAPSHOTS, DIM_CATEGORY, root=root
    )
    names = products.selectExpr(
        "load_ts", "category AS name", "id", "false AS is_listed"
    ).union(categories.selectExpr("load_ts", "category_name", "NULL", "true"))
    existing_keys = dim_category.select(
        normalize_text("category_name").alias("category_key")
    ).distinct()
    return (
        names.filter("name IS NOT NULL")
        .groupBy("load_ts", normalize_text("name").alias("category_key"))
        .agg(
            F.expr("bool_or(is_listed) AS listed"),
            F.expr("count(DISTINCT id) AS products"),
            F.expr("count(DISTINCT name) FILTER (WHERE NOT is_listed) AS spellings"),
        )
        .join(
            existing_keys.selectExpr("*", "true AS is_stored"), "category_key", "left"
        )
        .selectExpr(
            "load_ts",
            "category_key",
            "listed",
            "products",
            "spellings",
            "is_stored IS NOT NULL AS in_warehouse",
        )
    )


def _find_missing_members(
    entity: str, members: DataFrame, snapshots: DataFrame
) -> DataFrame:
    loads, load_count = _build_load_sequence(snapshots)
    last_seen = snapshots.groupBy(F.expr("string(id) AS member_id")).agg(
        F.expr("max(load_ts) AS load_ts")
    )
    return (
        members.toDF("member_id")
        .filter("member_id IS NOT NULL")
        .distinct()
        .join(last_seen, "member_id", "left")
        .join(loads, "load_ts", "left")
        .selectExpr(
            f"'{entity}' AS entity",
            "member_id",
            "load_ts AS last_seen",
            f"coalesce(later_loads, {load_count}) AS loads_missed",
        )
        .filter("loads_missed > 0")
    )


def absent_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List warehouse customers and products no longer in the source; loads do not expire them."""
    dim_customer, dim_product, users, products = read_tables(
        spark,
        data_dir,
        DIM_CUSTOMER,
        DIM_PRODUCT,
        USER_SNAPSHOTS,
        PRODUCT_SNAPSHOTS,
        root=root,
    )
    current_ids = dim_customer.filter("is_current").select("customer_id")
    with JobPool(spark) as pool:
        missing_customers_future = pool.submit(
            _find_missing_members, "customer", current_ids, users
        )
        missing_products = _find_missing_members(
            "product", dim_product.select("product_id"), products
        )
    return missing_customers_future.result().union(missing_products)


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each product and user field per load, to catch nulls, blanks and oversized text."""
    return union_all(
        profile(
            read_table(spark, data_dir, ENTITIES[entity]), by=["load_ts"]
        ).selectExpr(f"'{entity}' AS entity", "*")
        for entity in ("product", "user")
    )


def late_cart_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count each load's new carts, bucketed by the days between cart date and arrival."""
    carts, headers = read_tables(spark, data_dir, CART_SNAPSHOTS, FACT_CART, root=root)
    arrivals = (
        carts.filter("id IS NOT NULL")
        .withColumn("delay", F.datediff("load_ts", parse_timestamp_ntz("date")))
        .groupBy(F.expr("string(id) AS cart_id"))
        .agg(F.expr("min(struct(load_ts, delay IS NULL, -delay AS lead)) AS first"))
        .join(headers, "cart_id", "left_anti")
        .selectExpr("first.load_ts", "-first.lead AS delay")
    )
    band_expr = """CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future'
                   WHEN delay <= 1 THEN 'on_time' WHEN delay <= 7 THEN 'week'
                   WHEN delay <= 30 THEN 'month' ELSE 'older' END"""
    return arrivals.groupBy("load_ts", F.expr(f"{band_expr} AS delay_band")).agg(
        F.expr("count(*) AS carts"), F.expr("max(delay) AS max_delay_days")
    )


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes from consecutive full product snapshots.

    An id with conflicting records in either load produces no change for that pair of loads.
    """
    products = read_table(spark, data_dir, PRODUCT_SNAPSHOTS)
    loads, _ = _build_load_sequence(products)
    deduplicated = deduplicate_records(
        products.filter("id IS NOT NULL"), ["id", "load_ts"]
    )
    window = "OVER (PARTITION BY id ORDER BY load_ts)"
    diff_exprs = ", ".join(
        f"if({field} <=> lag({field}) {window}, NULL, '{field}')"
        for field in _PRODUCT_FIELDS
    )
    compared = lookup(deduplicated, loads, "load_ts").selectExpr(
        "id",
        "load_ts",
        "price",
        "is_conflict",
        "previous_load",
        "next_load",
        f"lag(load_ts) {window} <=> previous_load AS was_there",
        f"lead(load_ts) {window} <=> next_load AS stays",
        f"lag(price) {window} AS price_before",
        f"if(NOT lag(is_conflict) {window}, concat_ws(',', {diff_exprs}), '') AS differences",
    )
    changes = compared.filter("NOT is_conflict").selectExpr(
        "id AS product_id",
        """stack(3,
            NOT was_there,                   load_ts,   'insert', NULL,        NULL,         price,
            was_there AND differences != '', load_ts,   'update', differences, price_before, price,
            NOT stays,                       next_load, 'delete', NULL,        price,        NULL
        ) AS (happened, load_ts, change, changed_fields, old_price, new_price)""",
    )
    return changes.filter("happened").select(
        "load_ts", "product_id", "change", "changed_fields", "old_price", "new_price"
    )


def cart_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts whose user or line items changed in the source between loads.

    Lines are compared as a multiset using row counts, so carts of any size are supported.
    """
    carts = read_table(spark, data_dir, CART_SNAPSHOTS)
    records = filter_valid_records(
        deduplicate_records(carts, ["id", "load_ts"])
    ).selectExpr(
        "id AS cart_id",
        "load_ts",
        "user_id",
        "sort_array(coalesce(products, array())) AS lines",
    )
    previous_expr = "lag(struct(load_ts, user_id, lines)) OVER (PARTITION BY cart_id ORDER BY load_ts)"
    revised = records.selectExpr("*", f"{previous_expr} AS previous").filter(
        "previous IS NOT NULL AND NOT (user_id <=> previous.user_id AND lines <=> previous.lines)"
    )
    group_columns = ["cart_id", "load_ts", "previous_load_ts", "user_changed"]
    signed_lines = revised.selectExpr(
        "cart_id",
        "load_ts",
        "previous.load_ts AS previous_load_ts",
        "NOT (user_id <=> previous.user_id) AS user_changed",
        "stack(2, 1, lines, -1, previous.lines) AS (sign, side)",
    ).selectExpr(*group_columns, "sign", "posexplode_outer(side) AS (position, line)")
    return (
        signed_lines.groupBy(*group_columns, "line.product_id", "line.quantity")
        .agg(F.expr("sum(if(position IS NULL, 0, sign)) AS surplus"))
        .groupBy(*group_columns)
        .agg(
            F.expr("int(sum(greatest(surplus, 0))) AS lines_added"),
            F.expr("int(sum(greatest(-surplus, 0))) AS lines_removed"),
        )
    )
