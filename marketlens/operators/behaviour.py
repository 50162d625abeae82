"""What buyers complain about, what they buy together, and where late deliveries begin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import year_month

#: A letter and all letters and combining marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"
MOST_COMPLAINING_SCORE = 2


def _words(*texts: str) -> Column:
    """The different words of some texts in lower case."""
    each = [F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)) for text in texts]
    return F.array_distinct(F.transform(F.concat(*each), F.lower))


def review_complaint_words(reviews: DataFrame, items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product category and word: reviews that hold it, those with a poor score, and their ratio to the category's.

    A ratio above 1 marks a word that goes with poor scores.  It is missing in a category
    without poor scores.  A review counts once per word, in each category of its order;
    reviews without words or score, or of unknown products, are left out.
    """
    low = F.count(F.when(F.col("review_score") <= MOST_COMPLAINING_SCORE, 1))
    categories = items.join(dim_product.select("product_id", "product_category"), "product_id").select("order_id", "product_category").distinct()
    written = (
        reviews.where("review_score is not null")
        .select("order_id", "review_score", _words("review_comment_title", "review_comment_message").alias("words"))
        .where(F.size("words") > 0).join(categories, "order_id")
    )
    totals = written.groupBy("product_category").agg(F.count(F.lit(1)).alias("_reviews"), low.alias("_low"))
    counts = written.select("product_category", "review_score", F.explode("words").alias("word")).groupBy("product_category", "word").agg(
        F.count(F.lit(1)).alias("reviews"), low.alias("low_reviews")
    )
    share = (F.col("low_reviews") / F.col("reviews")) / (F.col("_low") / F.col("_reviews"))
    same = F.col("t.product_category").eqNullSafe(F.col("c.product_category"))
    return counts.alias("c").join(totals.alias("t"), same).select(
        "c.product_category", "word", "reviews", "low_reviews", F.when(F.col("_low") > 0, share).alias("complaint_ratio")
    )


def category_affinity(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per pair of product categories that a person has bought: how many did, and how much more often than by chance.

    Each person counts once per category, however often they bought there.  A person has no
    more pairs than the catalogue's categories allow.
    """
    bought = (
        fact.where("customer_unique_id is not null").select("customer_unique_id", "product_id")
        .join(dim_product.select("product_id", "product_category"), "product_id")
        .select("customer_unique_id", "product_category").distinct()
    )
    baskets = bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("product_category")).alias("categories"))
    later = lambda c, i: F.transform(F.slice("categories", i + 2, F.size("categories")), lambda d: F.struct(c.alias("category_a"), d.alias("category_b")))
    pairs = baskets.where(F.size("categories") > 1).select(F.inline(F.flatten(F.transform("categories", later))))
    both = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("persons_both"))
    each = bought.groupBy("product_category").agg(F.count(F.lit(1)).alias("persons"))
    of = lambda side: each.select(F.col("product_category").alias(f"category_{side}"), F.col("persons").alias(f"persons_{side}"))
    everyone = baskets.agg(F.count(F.lit(1)).alias("_all"))  # one row
    lift = F.col("persons_both").cast("double") * F.col("_all") / (F.col("persons_a").cast("double") * F.col("persons_b"))
    return both.join(of("a"), "category_a").join(of("b"), "category_b").crossJoin(F.broadcast(everyone)).select(
        "category_a", "category_b", "persons_both", "persons_a", "persons_b", lift.alias("lift")
    )


def _micros(start: str, end: str) -> Column:
    """Microseconds between two wall-clock times, whatever the session's time zone."""
    return F.datediff(end, start).cast("long") * 86_400_000_000 + _of_day(end) - _of_day(start)


def _of_day(time: str) -> Column:
    seconds = F.hour(time) * 3600 + F.minute(time) * 60
    return seconds.cast("long") * 1_000_000 + (F.date_part(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long")


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: mean days of each stage, and whether late ones were handed over late.

    The stages are approval, handling by the seller and transport; each mean covers the
    orders that have both of its times.  A late order counts as handed over late if the
    carrier got it after the earliest deadline of its items.
    """
    deadlines = items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("_deadline"))
    stages = {
        "approval_days": ("order_purchase_timestamp", "order_approved_at"),
        "handling_days": ("order_approved_at", "order_delivered_carrier_date"),
        "transport_days": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    }
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    handed, due = F.col("order_delivered_carrier_date"), F.col("_deadline")
    delivered = orders.where("order_delivered_customer_date is not null").join(deadlines, "order_id", "left")
    mean = lambda times: F.sum(_micros(*times)).cast("double") / F.count(_micros(*times)) / 86_400_000_000
    return delivered.groupBy(year_month("order_purchase_timestamp").alias("period")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        *[F.when(F.count(_micros(*times)) > 0, mean(times)).alias(name) for name, times in stages.items()],
        F.count(F.when(late, 1)).alias("late_orders"),
        F.count(F.when(late & (handed > due), 1)).alias("late_handover_orders"),
        F.count(F.when(late & (handed <= due), 1)).alias("timely_handover_orders"),
    )
