"""One nested document per order, for order search and customer service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Times are written with microseconds, so that files give back what went in.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def order_documents(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                    dim_product: DataFrame) -> DataFrame:
    """Each order with its items, payments and reviews as sorted lists, empty where it has none.

    Lists are made per order before the joins, so no join multiplies rows.  Repeated
    payments stay.  Rows of unknown orders are left out.
    """
    products = dim_product.where("product_id is not null").select("product_id", "product_category")

    def listed(rows: DataFrame, name: str, *fields: str) -> DataFrame:
        rows = rows.where("order_id is not null").groupBy("order_id")
        return rows.agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))

    lists = (
        listed(items.join(products, "product_id", "left"), "items", "order_item_id", "product_id", "product_category", "seller_id", "price", "freight_value"),
        listed(payments, "payments", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        listed(reviews, "reviews", "review_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date"),
    )
    documents = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "left"
    )
    for rows in lists:
        documents = documents.join(rows, "order_id", "left")
    return documents.select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
        *[F.coalesce(name, F.array()).alias(name) for name in ("items", "payments", "reviews")],
    )


def export_json(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line to a new folder, and return the documents read from there."""
    documents.write.options(**JSON_OPTIONS).json(path)
    return documents.sparkSession.read.schema(documents.schema).options(**JSON_OPTIONS).json(path)
