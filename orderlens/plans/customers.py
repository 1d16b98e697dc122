"""Customer analyses: RFM scores and segments, first-purchase cohorts, retention, repeat rate.

Each takes ``customer_key``: ``"customer_id"`` treats a buyer account as the customer, and
``"customer_unique_id"`` a person, found through ``buyers``, across all of their accounts.
Only delivered orders count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import days_since, month_label, month_offset, month_start
from orderlens.functions.numbers import money_sum, percentage, rounded_double, rounded_money
from orderlens.operators.orders import (
    PURCHASED,
    attribute_to_person,
    delivered_order_rows,
    delivered_order_values,
    delivered_orders,
    item_totals,
)
from orderlens.operators.reshape import pivot_zero_fill
from orderlens.sources.dataset import Dataset

ACCOUNT = "customer_id"
PERSON = "customer_unique_id"

# Segment names, in the order the rules are tried.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
RECENT = "Recent Customers"
AT_RISK = "At Risk"
NEED_ATTENTION = "Need Attention"


def _check_key(customer_key: str) -> None:
    if customer_key not in (ACCOUNT, PERSON):
        raise ValueError(f"customer_key must be {ACCOUNT!r} or {PERSON!r}, got {customer_key!r}")


def rfm_metrics(ds: Dataset, customer_key: str = ACCOUNT) -> DataFrame:
    """Per customer: latest purchase, distinct delivered orders with items, and their revenue.

    A NULL account id is a customer of its own; orders without items do not count.
    """
    _check_key(customer_key)
    rows = delivered_order_values(ds)
    if customer_key == PERSON:
        rows = attribute_to_person(rows, ds)
    return rows.groupBy(customer_key).agg(
        F.max(PURCHASED).alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        F.when(F.sum("value_count") > 0, money_sum("value_sum")).alias("monetary"),
    )


def rfm_scores(
    ds: Dataset,
    as_of,
    recency_days: tuple[float, float] = (90, 180),
    min_frequency: int = 2,
    monetary_cutoffs: tuple[float, float] = (200, 500),
    customer_key: str = ACCOUNT,
) -> DataFrame:
    """RFM scores and segment of each customer against the reference time ``as_of``, or against now where it is ``None``.

    Recency is 3 within ``recency_days[0]`` fractional days of ``as_of`` (a later purchase
    included), 2 within ``recency_days[1]``, else 1; frequency is 2 from ``min_frequency``
    orders; monetary is 3 from ``monetary_cutoffs[1]``, 2 from ``monetary_cutoffs[0]``. NULL
    inputs score 1. The segment depends on recency and frequency only.
    """
    metrics = rfm_metrics(ds, customer_key)
    return score_rfm(metrics, as_of, recency_days, min_frequency, monetary_cutoffs)


def score_rfm(metrics: DataFrame, as_of, recency_days, min_frequency, monetary_cutoffs) -> DataFrame:
    """Adds the three scores and the segment to RFM metrics rows."""
    days = days_since("last_purchase", as_of)
    r1, r2 = recency_days
    m1, m2 = (F.lit(Decimal(str(m))) for m in monetary_cutoffs)
    recency = F.when(days <= r1, 3).when(days <= r2, 2).otherwise(1)
    frequency = F.when(F.col("frequency") >= min_frequency, 2).otherwise(1)
    monetary = F.when(F.col("monetary") >= m2, 3).when(F.col("monetary") >= m1, 2).otherwise(1)
    scored = metrics.withColumns(
        {
            "recency_score": recency.cast("int"),
            "freq_score": frequency.cast("int"),
            "monetary_score": monetary.cast("int"),
        }
    )
    r, f = F.col("recency_score"), F.col("freq_score")
    segment = (
        F.when((r == 3) & (f == 2), CHAMPIONS)
        .when((r >= 2) & (f == 2), LOYAL)
        .when(r == 3, RECENT)
        .when((r == 1) & (f == 1), AT_RISK)
        .otherwise(NEED_ATTENTION)
    )
    return scored.withColumn("segment", segment)


def rfm_segments(ds: Dataset, as_of, customer_key: str = ACCOUNT, **scoring) -> DataFrame:
    """Size, mean revenue and mean order count of each segment, largest first."""
    scores = rfm_scores(ds, as_of, customer_key=customer_key, **scoring)
    return summarize_segments(scores)


def summarize_segments(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            rounded_money(F.sum("monetary"), F.count("monetary")).alias("avg_revenue"),
            rounded_money(F.sum("frequency"), F.count("frequency"), numerator_scale=0).alias("avg_orders"),
        )
        .orderBy(F.col("customer_count").desc(), "segment")
    )


def customer_cohorts(ds: Dataset, customer_key: str = ACCOUNT) -> DataFrame:
    """Month (``YYYY-MM``) of each customer's first delivered purchase; NULL if every time is NULL."""
    _check_key(customer_key)
    firsts = (
        delivered_order_rows(ds)
        .where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(F.min(month_start(PURCHASED)).alias("cohort"))
    )
    if customer_key == PERSON:
        # One row per account meets the buyers table, then accounts fold into persons.
        firsts = attribute_to_person(firsts, ds).groupBy(PERSON).agg(F.min("cohort").alias("cohort"))
    return firsts.select(customer_key, month_label("cohort").alias("cohort_month"))


def customer_months(ds: Dataset, customer_key: str = ACCOUNT) -> DataFrame:
    """Distinct (customer, purchase month) pairs of delivered rows with a customer and a time.

    Pairs are formed per account before the buyers lookup, so that join sees at most one
    row per account and month.
    """
    _check_key(customer_key)
    rows = delivered_order_rows(ds)
    pairs = (
        rows.where(F.col(ACCOUNT).isNotNull() & F.col(PURCHASED).isNotNull())
        .select(ACCOUNT, month_start(PURCHASED).alias("month"))
        .distinct()
    )
    if customer_key == PERSON:
        pairs = attribute_to_person(pairs, ds).select(PERSON, "month").distinct()
    return pairs


def with_cohort(pairs: DataFrame, customer_key: str) -> DataFrame:
    """Adds each customer's first month as ``cohort``.

    The window runs over distinct (customer, month) pairs, so a partition holds at most one row
    per calendar month of a customer, however many orders they placed.
    """
    return pairs.withColumn("cohort", F.min("month").over(Window.partitionBy(customer_key)))


def cohort_month_counts(pairs: DataFrame, customer_key: str) -> DataFrame:
    """Distinct customers per (cohort, month) with the cohort's size in its own month."""
    counts = with_cohort(pairs, customer_key).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_customers", size)


def cohort_retention(ds: Dataset, customer_key: str = ACCOUNT) -> DataFrame:
    """Distinct buyers per cohort and calendar month and their percentage of the cohort.

    Only (cohort, month) pairs that occur are listed, sorted by both months.
    """
    counts = cohort_month_counts(customer_months(ds, customer_key), customer_key)
    return counts.select(
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("order_month"),
        "customers",
        "cohort_customers",
        percentage("customers", "cohort_customers").alias("retention_rate"),
    ).orderBy("cohort_month", "order_month")


def cohort_count_matrix(
    ds: Dataset, periods: int = 12, customer_key: str = ACCOUNT
) -> DataFrame:
    """Distinct buyers by cohort and months since first purchase, columns ``m0`` ... ``m{periods-1}``.

    Cells without buyers are 0; offsets of ``periods`` or more are not shown.
    """
    pairs = with_cohort(customer_months(ds, customer_key), customer_key)
    offsets = (
        pairs.withColumn("offset", month_offset("cohort", "month"))
        .where(F.col("offset") < periods)
        .groupBy("cohort", "offset")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    wide = pivot_zero_fill(offsets, "cohort", "offset", range(periods), "customers", "m")
    return wide.select(month_label("cohort").alias("cohort_month"), *[f"m{k}" for k in range(periods)]).orderBy(
        "cohort_month"
    )


def retention_matrix(
    ds: Dataset,
    cohorts: int = 12,
    periods: int = 7,
    customer_key: str = ACCOUNT,
) -> DataFrame:
    """:func:`cohort_count_matrix` as percentages of ``m0`` for the earliest ``cohorts`` cohorts.

    Rounded once to 1 decimal with halves to even, as the heatmap shows it; ``m0`` is 100.0.
    """
    counts = cohort_count_matrix(ds, periods, customer_key).orderBy("cohort_month").limit(cohorts)
    return counts.select(
        "cohort_month",
        *[
            rounded_double(F.col(f"m{k}") * F.lit(100), "m0", 1, half_even=True).alias(f"m{k}")
            for k in range(periods)
        ],
    ).orderBy("cohort_month")


def repeat_purchase_rate(ds: Dataset, customer_key: str = ACCOUNT) -> DataFrame:
    """Percentage of customers with more than one delivered order row (identical repeats once).

    NULL account ids are left out; NULL when there are no customers.
    """
    _check_key(customer_key)
    rows = delivered_orders(ds)
    if customer_key == ACCOUNT:
        return repeat_rate_of_rows(rows)
    per_account = rows.where(F.col(ACCOUNT).isNotNull()).groupBy(ACCOUNT).agg(F.count(F.lit(1)).alias("n"))
    per_person = attribute_to_person(per_account, ds).groupBy(PERSON).agg(F.sum("n").alias("n"))
    return per_person.agg(percentage(F.count_if(F.col("n") > 1), F.count(F.lit(1))).alias("repeat_rate_pct"))


def repeat_rate_of_rows(rows: DataFrame) -> DataFrame:
    """Repeat rate of buyer accounts over order rows, one row per order.

    The NULL account is grouped like any other and left out only when counting, so no
    filter on the account is pushed beneath the rows: a caller that derives other figures
    from the same rows shares their shuffles.
    """
    per_account = rows.groupBy(ACCOUNT).agg(F.count(F.lit(1)).alias("n"))
    known = F.col(ACCOUNT).isNotNull()
    return per_account.agg(
        percentage(F.count_if(known & (F.col("n") > 1)), F.count_if(known)).alias("repeat_rate_pct")
    )


def cohort_lifetime_value(ds: Dataset) -> DataFrame:
    """What a new buyer becomes worth: cumulative revenue per person of each first-purchase cohort.

    One row per cohort and number of months since the first purchase, up to the latest purchase
    month of all, without gaps. Delivered orders count towards a cohort's size with or without
    items. Revenue is first summed per account and month, so the buyers lookup and the search for
    the first month see at most one row per month of an account.
    """
    orders = delivered_orders(ds).where(F.col(ACCOUNT).isNotNull() & F.col(PURCHASED).isNotNull())
    per_account = (
        orders.select("order_id", ACCOUNT, month_start(PURCHASED).alias("month"))
        .join(item_totals(ds.items).select("order_id", "value_sum"), "order_id", "left")
        .groupBy(ACCOUNT, "month")
        .agg(F.sum("value_sum").alias("value_sum"))
    )
    per_person = attribute_to_person(per_account, ds).groupBy(PERSON, "month").agg(F.sum("value_sum").alias("value_sum"))
    cells = (
        with_cohort(per_person, PERSON)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("buyers"), money_sum("value_sum").alias("revenue"))
    )
    # From here on there is one row per pair of months.
    cohorts = cells.groupBy("cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).alias("persons"), F.max("month").alias("last")
    )
    span = month_offset("cohort", F.max("last").over(Window.partitionBy()))
    grid = cohorts.withColumn("span", span).select(
        "cohort", "persons", F.explode(F.sequence(F.lit(0), "span")).alias("months_since")
    )
    sums = cells.select("cohort", month_offset("cohort", "month").alias("months_since"), "revenue")
    so_far = Window.partitionBy("cohort").orderBy("months_since")
    return (
        grid.join(sums, ["cohort", "months_since"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")))
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(28,2)"))
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            "persons",
            "revenue",
            "cumulative_revenue",
            rounded_money("cumulative_revenue", "persons").alias("value_per_person"),
        )
        .orderBy("cohort_month", "months_since")
    )
