"""The model graph: which model reads which, built lazily once per run.

``Lineage`` turns raw tables into every staged, intermediate and mart
DataFrame. Each model is built on first use and reused afterwards, so a mart
read by eleven others is planned once. ``corrected=True`` switches every
model with a known fault in the legacy definitions to its intended form.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from marketlens.operators import (
    customers,
    features,
    finance,
    marketing,
    orders,
    products,
    scorecards,
    staging,
)
from marketlens.sources.tables import RawTables

STAGING_MODELS = (
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
    "stg_customers",
    "stg_sellers",
    "stg_geolocation",
    "stg_products",
    "stg_product_category_name_translation",
)
INTERMEDIATE_MODELS = (
    "int_orders_with_payments",
    "int_orders_with_items",
    "int_orders_with_reviews",
    "int_orders_enriched",
    "int_products_with_category",
    "int_customers_with_orders",
)
MART_MODELS = (
    "fct_orders",
    "dim_products",
    "fct_customer_orders",
    "dim_customers",
    "fct_revenue",
    "fct_payments",
    "fct_cac_payback",
    "fct_deliveries",
    "fct_seller_performance",
    "fct_category_performance",
    "fct_order_reviews",
    "fct_product_reviews",
    "fct_customer_features",
    "fct_order_features",
    "fct_product_features",
)


class Lineage:
    """Every model of one set of raw tables.

    ``overrides`` replaces a model by an already-built DataFrame, for example
    ``fct_orders`` read back from its written table, so downstream marts
    start from the stored result instead of recomputing it.
    """

    def __init__(
        self,
        raw: RawTables,
        corrected: bool = False,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.raw = raw
        self.corrected = corrected
        self.overrides = dict(overrides or {})

    def model(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return getattr(self, name)

    # seed
    @cached_property
    def marketing_spend(self) -> DataFrame:
        return self.raw.marketing_spend

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.purchase_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw.order_reviews)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.geolocation)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_product_category_name_translation(self) -> DataFrame:
        return staging.stg_product_category_name_translation(
            self.raw.product_category_name_translation
        )

    # intermediate
    @cached_property
    def int_orders_with_payments(self) -> DataFrame:
        return orders.int_orders_with_payments(
            self.model("stg_orders"), self.model("stg_order_payments"), self.corrected
        )

    @cached_property
    def int_orders_with_items(self) -> DataFrame:
        return orders.int_orders_with_items(self.model("stg_order_items"))

    @cached_property
    def int_orders_with_reviews(self) -> DataFrame:
        return orders.int_orders_with_reviews(self.model("stg_order_reviews"))

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        located = orders.orders_with_person(self.model("stg_orders"), self.model("stg_customers"))
        return orders.int_orders_enriched(
            orders.int_orders_with_payments(located, self.model("stg_order_payments"), self.corrected),
            self.model("int_orders_with_items"),
            self.model("int_orders_with_reviews"),
        )

    @cached_property
    def int_products_with_category(self) -> DataFrame:
        return products.int_products_with_category(
            self.model("stg_products"),
            self.model("stg_product_category_name_translation"),
        )

    @cached_property
    def int_customers_with_orders(self) -> DataFrame:
        # fct_orders carries every column of the enriched orders, so a stored
        # order fact can stand in for them.
        source = self.overrides.get("fct_orders", None)
        enriched = source if source is not None else self.model("int_orders_enriched")
        return customers.int_customers_with_orders(
            enriched, self.model("stg_order_reviews"), self.corrected
        )

    @cached_property
    def items_with_products(self) -> DataFrame:
        return products.items_with_products(self.model("stg_order_items"), self.model("dim_products"))

    @cached_property
    def product_items(self) -> DataFrame:
        return products.items_of_known_products(self.model("items_with_products"))

    # marts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return orders.fct_orders(self.model("int_orders_enriched"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return products.dim_products(self.model("int_products_with_category"))

    @cached_property
    def customer_scores(self) -> DataFrame:
        return customers.rfm_scores(self.model("int_customers_with_orders"), self.corrected)

    @cached_property
    def fct_customer_orders(self) -> DataFrame:
        return customers.fct_customer_orders(self.model("customer_scores"), self.corrected)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.model("customer_scores"), self.corrected)

    @cached_property
    def fct_revenue(self) -> DataFrame:
        return finance.fct_revenue(self.model("fct_orders"))

    @cached_property
    def fct_payments(self) -> DataFrame:
        return finance.fct_payments(self.model("stg_order_payments"), self.model("fct_orders"))

    @cached_property
    def fct_cac_payback(self) -> DataFrame:
        customer_orders = None if self.corrected else self.model("fct_customer_orders")
        return marketing.fct_cac_payback(
            customer_orders,
            self.model("fct_orders"),
            self.model("marketing_spend"),
            self.corrected,
        )

    @cached_property
    def fct_deliveries(self) -> DataFrame:
        return scorecards.fct_deliveries(self.model("fct_orders"))

    @cached_property
    def fct_seller_performance(self) -> DataFrame:
        return scorecards.fct_seller_performance(
            self.model("stg_order_items"), self.model("fct_orders"), self.model("stg_sellers")
        )

    @cached_property
    def fct_category_performance(self) -> DataFrame:
        return scorecards.fct_category_performance(
            self.model("product_items"), self.model("fct_orders"), self.corrected
        )

    @cached_property
    def fct_order_reviews(self) -> DataFrame:
        return scorecards.fct_order_reviews(
            self.model("stg_order_reviews"), self.model("fct_orders")
        )

    @cached_property
    def fct_product_reviews(self) -> DataFrame:
        return scorecards.fct_product_reviews(
            self.model("stg_order_reviews"),
            self.model("fct_orders"),
            self.model("stg_order_items"),
            self.model("dim_products"),
        )

    @cached_property
    def fct_customer_features(self) -> DataFrame:
        return features.fct_customer_features(
            self.model("fct_customer_orders"),
            self.model("dim_customers"),
            self.model("fct_orders"),
        )

    @cached_property
    def fct_order_features(self) -> DataFrame:
        return features.fct_order_features(
            self.model("fct_orders"), self.model("product_items"), self.corrected
        )

    @cached_property
    def fct_product_features(self) -> DataFrame:
        return features.fct_product_features(
            self.model("dim_products"),
            self.model("stg_order_items"),
            self.model("fct_orders"),
            self.model("fct_product_reviews"),
        )
