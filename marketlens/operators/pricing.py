"""How demand responds to price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import local_time, month_start, round_money, round_ratio
from marketlens.functions.calendar import LOCAL_ZONE
from marketlens.operators.finance import not_canceled


def monthly_product_sales(order_items: DataFrame, orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """``product_id, order_month, units, price``: units sold and their mean price to a cent.

    Only items with a price, in orders that aren't canceled. Repeated rows of an
    order count as one, in the month of the earliest.
    """
    months = (
        orders.where(not_canceled())
        .groupBy("order_id")
        .agg(month_start(local_time(F.min("order_purchase_timestamp"), zone)).alias("order_month"))
    )
    cents = (round_money(F.col("price")) * 100).cast("long")
    # Units of one product in an order are summed before the join, so a bulk order costs one row.
    sold = (
        order_items.where(F.col("price") > 0)
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum(cents).alias("cents"))
    )
    units = F.sum("units")
    return sold.join(months, "order_id").groupBy("product_id", "order_month").agg(
        units.alias("units"), round_ratio(F.sum("cents"), units * 100, 2).alias("price")
    )


def price_elasticity_by_category(order_items: DataFrame, orders: DataFrame, products: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Percent change of units sold for one percent of price, per product category.

    One slope per category is fitted to the logarithms of monthly units and price, while each
    product keeps a level of its own. That equals summing each product's deviations from
    its own means, so the fit is two aggregations. Products that never changed their price
    say nothing about the slope; a category of only such products has none.
    """
    categories = products.select("product_id", "product_category_name")
    sales = monthly_product_sales(order_items, orders, zone).join(categories, "product_id")
    x, y, months = F.log("price"), F.log("units"), F.count(F.lit(1))
    moved = F.min("price") < F.max("price")
    of_product = sales.groupBy("product_category_name", "product_id").agg(
        months.alias("months"),
        F.when(moved, F.covar_pop(x, y) * months).alias("together"),
        F.when(moved, F.var_pop(x) * months).alias("alone"),
    )
    slope = F.round(F.sum("together") / F.sum("alone"), 4)
    return of_product.groupBy("product_category_name").agg(
        F.sum("months").alias("product_months"), (slope + F.lit(0.0)).alias("elasticity")
    )
