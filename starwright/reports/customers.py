"""Customer reports: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_or_zero
from starwright.functions.text import normalize_text
from starwright.operators.components import connected_components
from starwright.operators.joins import lookup
from starwright.operators.numbering import with_quantile_scores
from starwright.periods import REPORTING_DAY
from starwright.reports.star import read_customer_carts
from starwright.schema import USER_SNAPSHOTS
from starwright.session import materialize
from starwright.sources.tables import read_table


def compute_customer_activity(
    spark: SparkSession, data_dir: str, today: date
) -> DataFrame:
    """Compute each customer's ``recency_days``, ``carts`` and ``spend`` before ``today``."""
    return (
        read_customer_carts(spark, data_dir)
        .filter(f"cart_date < date'{today}'")
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff(date'{today}', max(cart_date)) AS recency_days"),
            F.expr("count(*) AS carts"),
            sum_or_zero("total_value").alias("spend"),
        )
    )


def customer_value(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend (RFM). Ties get equal scores."""
    activity = materialize(compute_customer_activity(spark, data_dir, today))
    metrics = {
        "recency_score": "-recency_days",
        "frequency_score": "carts",
        "spend_score": "spend",
    }
    return with_quantile_scores(activity, metrics, grades=5)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Both windows run over monthly aggregates, so each window partition has one row per month.
    """
    monthly = (
        read_customer_carts(spark, data_dir)
        .groupBy("customer_id", F.expr("trunc(cart_date, 'month') AS cart_month"))
        .agg(F.expr("sum(total_value) AS revenue"))
        .selectExpr(
            "*", "min(cart_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
    )
    months_since = """12 * (year(cart_month) - year(cohort_month))
                      + month(cart_month) - month(cohort_month) AS months_since"""
    return (
        monthly.groupBy("cohort_month", F.expr(months_since))
        .agg(
            F.expr("count(*) AS active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or phone, directly or transitively.

    Each account is linked only to the lowest account id with the same contact, so the edge count
    stays linear even when millions of accounts share a contact.
    """
    users = read_table(spark, data_dir, USER_SNAPSHOTS).filter("id IS NOT NULL")
    accounts = materialize(
        users.select(
            F.expr("id AS user_id"),
            normalize_text("email").alias("email"),
            F.expr("regexp_replace(phone, '[^0-9]', '') AS phone"),
        ).distinct()
    )
    contacts = accounts.selectExpr(
        "user_id",
        """posexplode(array(nullif(email, ''), if(phone RLIKE '[1-9]', phone, NULL)))
           AS (channel, contact)""",
    ).filter("contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("channel", "contact")
        .agg(F.expr("min(user_id) AS anchor"), F.expr("max(user_id) AS highest"))
        .filter("anchor < highest")
    )
    edges = lookup(contacts, shared_contacts, ["channel", "contact"], required=True)
    components = connected_components(edges, "user_id", "anchor").toDF(
        "user_id", "root"
    )
    group_counts = components.groupBy(F.expr("root AS group_id")).agg(
        F.expr("count(*) AS others")
    )
    members = (
        accounts.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .selectExpr("user_id", "coalesce(root, user_id) AS group_id")
    )
    return lookup(members, group_counts, "group_id").selectExpr(
        "user_id", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )
