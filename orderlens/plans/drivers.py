"""What makes deliveries slow: a linear regression over all delivered orders."""

from __future__ import annotations

from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import SECONDS_PER_DAY, elapsed_seconds
from orderlens.operators.orders import DELIVERED_AT, PURCHASED, delivered_orders
from orderlens.sources.dataset import Dataset

# Factors and the units in which their whole numbers count; weights are stored in grams.
FACTORS = {"constant": 1, "items": 1, "weight_kg": 1000, "other_state": 1, "weekend": 1, "peak_season": 1}
MICROSECONDS_PER_DAY = SECONDS_PER_DAY * 10**6


def delivery_observations(ds: Dataset, sellers: DataFrame) -> DataFrame:
    """One row of whole numbers per delivered order row with items: the factors and ``time`` in microseconds.

    Orders with an item of unknown weight or seller state, or a buyer of unknown state, are left out.
    """
    items = (
        ds.items.select("order_id", "product_id", "seller_id")
        .join(ds.products.select("product_id", "product_weight_g"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    parcels = items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.sum("product_weight_g").alias("weight_kg"),
        F.min("seller_state").alias("_first"),
        F.max("seller_state").alias("_last"),
        (F.least(F.count("product_weight_g"), F.count("seller_state")) == F.count("*")).alias("_known"),
    )
    buyers = ds.customers.where("customer_state IS NOT NULL").select("customer_id", "customer_state")
    time = (elapsed_seconds(PURCHASED, DELIVERED_AT) * 10**6).cast("long")
    orders = delivered_orders(ds).select("order_id", "customer_id", PURCHASED, time.alias("time")).where("time IS NOT NULL")
    other = (F.col("_first") != F.col("customer_state")) | (F.col("_last") != F.col("customer_state"))
    day = F.to_date(PURCHASED)
    return orders.join(parcels.where("_known"), "order_id").join(buyers, "customer_id").select(
        F.lit(1).alias("constant"),
        "items",
        "weight_kg",
        other.cast("int").alias("other_state"),
        (F.weekday(day) >= 5).cast("int").alias("weekend"),
        (F.month(day) >= 11).cast("int").alias("peak_season"),
        "time",
    )


def least_squares(products: list[list[int]], outcomes: list[int], squares: int, rows: int) -> list[tuple[Fraction | None, float | None]]:
    """Coefficients and standard errors from exact sums of products; None where a coefficient isn't unique.

    The matrix ``products`` is reduced beside a unit matrix. A factor that depends on others leaves a
    column without a pivot, and every factor with an entry in such a column can be traded against it.
    """
    size = len(products)
    table = [[Fraction(x) for x in [*row, y, *(int(i == k) for k in range(size))]] for i, (row, y) in enumerate(zip(products, outcomes))]
    pivots: dict[int, int] = {}
    for column in range(size):
        row = next((i for i in range(len(pivots), size) if table[i][column]), None)
        if row is None:
            continue
        at = len(pivots)
        table[at], table[row] = table[row], table[at]
        table[at] = [x / table[at][column] for x in table[at]]
        for i in range(size):
            if i != at and table[i][column]:
                table[i] = [x - table[i][column] * y for x, y in zip(table[i], table[at])]
        pivots[column] = at
    free = [c for c in range(size) if c not in pivots]
    error = squares - sum((table[at][size] * outcomes[c] for c, at in pivots.items()), Fraction(0))
    found: list[tuple[Fraction | None, float | None]] = []
    for factor in range(size):
        at = pivots.get(factor)
        if at is None or any(table[at][c] for c in free):
            found.append((None, None))
            continue
        spread = error * table[at][size + 1 + factor] / (rows - len(pivots)) if rows > size else None
        found.append((table[at][size], None if spread is None else sqrt(spread)))
    return found


def delay_drivers(ds: Dataset, sellers: DataFrame) -> DataFrame:
    """How many days each factor adds to a delivery, with its standard error: always one row per factor.

    Spark adds up the products of all pairs of factors, exactly and in one pass; what is left to solve has as
    many unknowns as there are factors.
    """
    names = [*FACTORS, "time"]
    whole = {c: F.col(c).cast("decimal(18,0)") for c in names}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = delivery_observations(ds, sellers).agg(*[F.coalesce(F.sum(whole[a] * whole[b]), F.lit(0)).alias(f"{a} {b}") for a, b in pairs]).first()
    total = {frozenset(pair): int(value) for pair, value in zip(pairs, sums)}
    products = [[total[frozenset((a, b))] for b in FACTORS] for a in FACTORS]
    rows = total[frozenset(["constant"])]
    found = least_squares(products, [total[frozenset((a, "time"))] for a in FACTORS], total[frozenset(["time"])], rows)
    result = [
        (factor, None if days is None else float(days * unit / MICROSECONDS_PER_DAY), None if error is None else error * unit / MICROSECONDS_PER_DAY, rows)
        for (factor, unit), (days, error) in zip(FACTORS.items(), found)
    ]
    return ds.spark.createDataFrame(result, "factor string, days double, std_error double, observations long")
