"""Schema definitions for the source, staging and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints.

    ``key`` is the primary key and ``unique`` is the natural key. Each table in ``parents`` is
    referenced by a foreign key with the same name as its primary key column. Tables that receive
    many small appends set ``sorted_by`` to the columns to sort by during compaction.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def surrogate(self) -> str:
        """The surrogate key column. Requires a single-column primary key."""
        (column,) = self.key
        return column

    def extended(self, **columns: str) -> Table:
        """Return a copy with extra columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})


# Source tables from the shop's API. A load is the set of rows with the same load_ts.

API_PAYLOADS = Table(
    "api_payloads",
    dict(payload_id="bigint", load_ts=TIMESTAMP_TYPE, endpoint="string", body="string"),
)
PRODUCT_SNAPSHOTS = Table(
    "product_snapshots",
    dict(
        id="string",
        title="string",
        price="double",
        description="string",
        category="string",
        image="string",
        rating="struct<rate:double,count:int>",
        load_ts=TIMESTAMP_TYPE,
    ),
)
USER_SNAPSHOTS = Table(
    "user_snapshots",
    dict(
        id="bigint",
        email="string",
        username="string",
        password="string",
        phone="string",
        name="struct<firstname:string,lastname:string>",
        address=(
            "struct<city:string,street:string,number:int,zipcode:string,"
            "geolocation:struct<lat:string,long:string>>"
        ),
        load_ts=TIMESTAMP_TYPE,
    ),
)
CART_SNAPSHOTS = Table(
    "cart_snapshots",
    dict(
        id="bigint",
        user_id="bigint",
        date="string",
        products="array<struct<product_id:bigint,quantity:int>>",
        load_ts=TIMESTAMP_TYPE,
    ),
)
CATEGORY_SNAPSHOTS = Table(
    "category_snapshots", dict(category_name="string", load_ts=TIMESTAMP_TYPE)
)
RECORD_SNAPSHOTS = (PRODUCT_SNAPSHOTS, USER_SNAPSHOTS, CART_SNAPSHOTS)
ALL_SNAPSHOTS = (*RECORD_SNAPSHOTS, CATEGORY_SNAPSHOTS)
SOURCE_TABLES = (API_PAYLOADS, *ALL_SNAPSHOTS)

# The source's log of when each decoded load started and finished landing.
LOAD_NOTICES = Table(
    "load_notices",
    dict(
        notice_id="bigint",
        load_ts=TIMESTAMP_TYPE,
        is_complete="boolean",
        noticed_at=TIMESTAMP_TYPE,
    ),
)

# Staging tables hold the latest accepted load, flattened and typed. created_at is its load_ts.

STG_PRODUCTS = Table(
    "stg_products",
    dict(
        id="string",
        title="string",
        price="double",
        description="string",
        category="string",
        image="string",
        rating_rate="double",
        rating_count="int",
        created_at=TIMESTAMP_TYPE,
    ),
)
STG_USERS = Table(
    "stg_users",
    dict(
        id="bigint",
        email="string",
        username="string",
        password="string",
        name_first="string",
        name_last="string",
        address_city="string",
        address_street="string",
        address_number="int",
        address_zipcode="string",
        address_geolocation_lat="string",
        address_geolocation_long="string",
        phone="string",
        created_at=TIMESTAMP_TYPE,
    ),
)
STG_CARTS = Table(
    "stg_carts",
    dict(
        cart_id="bigint",
        user_id="bigint",
        date=TIMESTAMP_TYPE,
        line_no="int",
        product_id="bigint",
        quantity="int",
        created_at=TIMESTAMP_TYPE,
    ),
)
STG_CATEGORIES = Table(
    "stg_categories", dict(category_name="string", created_at=TIMESTAMP_TYPE)
)
STAGING_TABLES = (STG_PRODUCTS, STG_USERS, STG_CARTS, STG_CATEGORIES)

# Warehouse tables. Source ids are stored as strings.

DIM_DATE = Table(
    "dim_date",
    dict(
        date_id="date",
        day="smallint",
        month="smallint",
        year="smallint",
        quarter="smallint",
        is_weekend="boolean",
    ),
    key=("date_id",),
)
DIM_CATEGORY = Table(
    "dim_category",
    dict(category_sk="bigint", category_name="string", created_at=TIMESTAMP_TYPE),
    key=("category_sk",),
    unique=("category_name",),
)
DIM_CUSTOMER = Table(
    "dim_customer",
    dict(
        customer_sk="bigint",
        customer_id="string",
        full_name="string",
        username="string",
        password="string",
        email="string",
        phone="string",
        full_address="string",
        geolocation="string",
        start_date=TIMESTAMP_TYPE,
        end_date=TIMESTAMP_TYPE,
        is_current="boolean",
        data_hash="string",
    ),
    key=("customer_sk",),
    unique=("customer_id", "start_date"),
)
DIM_PRODUCT = Table(
    "dim_product",
    dict(
        product_sk="bigint",
        product_id="string",
        title="string",
        price=PRICE_TYPE,
        description="string",
        image_url="string",
        rating_rate="double",
        rating_count="decimal(18,0)",
        data_hash="string",
        created_at=TIMESTAMP_TYPE,
        updated_at=TIMESTAMP_TYPE,
        category_sk="bigint",
    ),
    key=("product_sk",),
    unique=("product_id",),
    parents=(DIM_CATEGORY,),
)
FACT_CART = Table(
    "fact_cart",
    dict(
        cart_sk="bigint",
        cart_id="string",
        customer_sk="bigint",
        cart_date="date",
        total_items="int",
        total_value=AMOUNT_TYPE,
    ),
    key=("cart_sk",),
    unique=("cart_id",),
    parents=(DIM_CUSTOMER,),
)
FACT_CART_ITEM = Table(
    "fact_cart_item",
    dict(
        cart_item_sk="bigint",
        cart_sk="bigint",
        product_sk="bigint",
        quantity="int",
        price=PRICE_TYPE,
        total=AMOUNT_TYPE,
        created_at=TIMESTAMP_TYPE,
    ),
    key=("cart_item_sk",),
    parents=(FACT_CART, DIM_PRODUCT),
)
WAREHOUSE_TABLES = (
    DIM_DATE,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART,
    FACT_CART_ITEM,
)

# Loads also write each item's source ids, so that a failed lookup can be traced.
ITEMS_WITH_LINEAGE = FACT_CART_ITEM.extended(
    cart_id="string", line_no="int", product_id="string"
)

# Quarantine and audit tables.

QUARANTINE = Table(
    "quarantine",
    dict(
        load_ts=TIMESTAMP_TYPE,
        endpoint="string",
        payload_id="bigint",
        record_no="int",
        line_no="int",
        reason="string",
        content="string",
    ),
    sorted_by=("load_ts", "payload_id"),
)
RUN_LOG = Table(
    "run_log",
    dict(
        load_ts=TIMESTAMP_TYPE,
        table_name="string",
        status="string",
        inserted="bigint",
        updated="bigint",
        row_count="bigint",
        started_at="timestamp",
        finished_at="timestamp",
        detail="string",
    ),
    sorted_by=("load_ts",),
)
STEP_LOG = Table(
    "step_log",
    dict(
        load_ts=TIMESTAMP_TYPE,
        step="string",
        step_no="int",
        status="string",
        rows_in="bigint",
        rows_out="bigint",
        error="string",
        run_at="timestamp",
        started_at="timestamp",
        finished_at="timestamp",
    ),
    sorted_by=("load_ts",),
)
