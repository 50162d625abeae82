"""Analytics over the star schema.

Each report is a function of gold DataFrames returning a DataFrame.  Money stays
decimal end to end; every "2 dp" figure is rounded once, half away from zero,
from an exact decimal quotient.  Global windows appear only over inputs already
reduced to a bounded size (months, years per category, score values).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import band, days_between, exact_ratio, trunc_mean, year_month
from marketlens.operators.quintiles import add_tiles, approx_tiles

# --------------------------------------------------------------------- sentiment


def _sentiment_label(score_sum: Column, score_n: Column) -> Column:
    """Label from the unrounded mean ``score_sum / score_n``, compared exactly."""
    return band(
        None,
        [
            (score_sum * 2 >= score_n * 9, "Exceptional"),
            (score_sum >= score_n * 4, "Highly Satisfied"),
            (score_sum >= score_n * 3, "Neutral/Indifferent"),
            (score_sum >= score_n * 2, "Low Satisfaction"),
        ],
        "Severe Dissatisfaction",
    )


def category_sentiment(fact: DataFrame, dim_product: DataFrame, dim_review: DataFrame) -> DataFrame:
    """Mean review score, joined volume, mean delivery delay and a label per category.

    The figures are those of joining the fact to the review dimension by order
    alone (an order with n lines and r review rows gives n x r rows per line
    group).  Instead of building that product, the review side is reduced to
    per-order weights (rows, scored rows, score sum) and every fact line is
    weighted by them: the same sums, linear in the input.
    """
    weights = (
        dim_review.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("w_rows"),
            F.count("review_score").alias("w_scored"),
            F.sum("review_score").alias("w_score_sum"),
        )
    )
    delay = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    joined = (
        fact.select("order_id", "product_id", delay.alias("delay"))
        .join(dim_product.select("product_id", "product_category"), "product_id")
        .join(weights, "order_id")
    )
    per_category = joined.groupBy("product_category").agg(
        F.sum("w_rows").alias("rows"),
        F.sum("w_scored").alias("scored"),
        F.sum("w_score_sum").alias("score_sum"),
        F.sum(F.col("delay").cast("long") * F.col("w_rows")).alias("delay_sum"),
        F.sum(F.when(F.col("delay").isNotNull(), F.col("w_rows"))).alias("delay_n"),
    )
    return per_category.select(
        "product_category",
        exact_ratio("score_sum", "scored").alias("average_review_score"),
        F.col("rows").cast("long").alias("total_items_purchased"),
        trunc_mean("delay_sum", "delay_n").alias("avg_days_delayed"),
        _sentiment_label(F.col("score_sum"), F.col("scored")).alias("category_sentiment"),
    )


# -------------------------------------------------------------- analytical table

#: What the reviewers wrote; only readers of single reviews need it.
REVIEW_TEXTS = ("review_title", "review_message")
#: Columns of the analytical table that the reports on it read.
RFM_COLUMNS = ("order_id", "order_purchase_timestamp", "customer_unique_id", "customer_segment", "product_category", "item_price", "freight_value")
DELIVERY_COLUMNS = ("order_id", "review_id", "review_score", "actual_delivery_days", "days_before_or_after_estimate")


def main_table(fact: DataFrame, dim_customer: DataFrame, segments: DataFrame, dim_product: DataFrame,
               dim_review: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Distinct reviewed sales lines with delivery, customer, product, review and seller fields.

    Identical units merge and a person with two zip prefixes repeats a line per
    prefix.  The duplicates are removed on the narrow fact columns *before* the
    joins: every side joined afterwards is unique on its key (person and zip,
    person, product, seller and zip) or made distinct (the order's reviews), so
    the joins cannot create duplicate rows.  The review dimension repeats a
    review per item; only its distinct (order, review) columns are joined.
    With texts they come last, so the long texts take part in one join only.

    ``dim_review`` may come without its texts; the result then lacks them, too.
    A review has one title and one message, so the rows are the same.  Reviews
    then come first, and duplicates are found where the order's rows already are.
    """
    texts = [c for c in REVIEW_TEXTS if c in dim_review.columns]
    reviews = (
        dim_review.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "review_id", "review_score", *texts)
        .distinct()
    )
    person = dim_customer.select("customer_unique_id", "customer_city", "customer_state", "customer_zip_code").join(
        segments.where(F.col("customer_unique_id").isNotNull()).select("customer_unique_id", "customer_segment"),
        "customer_unique_id",
        "left",
    )
    lines = fact.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        "item_price",
        "freight_value",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    lines = (
        (lines if texts else lines.join(reviews, "order_id"))
        .distinct()
        .join(dim_product.select("product_id", "product_category"), "product_id", "left")
        .join(dim_seller, "seller_id", "left")
        .join(person, "customer_unique_id", "left")
    )
    if texts:
        lines = lines.join(reviews, "order_id")
    return lines.select(
        "order_id",
        year_month("order_purchase_timestamp").alias("order_month_year"),
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("actual_delivery_days"),
        days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "days_before_or_after_estimate"
        ),
        "customer_unique_id",
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_zip_code",
        "product_id",
        "product_category",
        "item_price",
        "freight_value",
        (F.col("item_price") + F.col("freight_value")).cast("decimal(11,2)").alias("total_customer_transaction_value"),
        "review_id",
        "review_score",
        *texts,
        "seller_id",
        "seller_city",
        "seller_state",
        "seller_zip_code",
    )


# ------------------------------------------------------------ purchase velocity

def _first_two_gap(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Summarise the gap between each person's first and second row in ``order``.

    ``row_number() <= 2`` is planned as a partial window group limit: each map
    task forwards at most two rows per person, so a person with millions of
    lines costs no more than one with two.
    """
    w = Window.partitionBy("customer_unique_id").orderBy(*order)
    firsts = (
        rows.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= 2)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.when(F.col("_n") == 1, F.col("order_purchase_timestamp"))).alias("_t1"),
            F.max(F.when(F.col("_n") == 2, F.col("order_purchase_timestamp"))).alias("_t2"),
        )
        .where(F.col("_rows") == 2)
        .select(days_between("_t1", "_t2").alias("gap"))
    )
    return firsts.agg(
        F.count(F.lit(1)).alias("total_repeat_buyers"),
        trunc_mean(F.sum(F.col("gap").cast("long")), F.count("gap")).alias("average_days_to_second_purchase"),
        F.min("gap").cast("int").alias("fastest_conversion_days"),
        F.max("gap").cast("int").alias("slowest_conversion_days"),
    )


def purchase_velocity(fact: DataFrame) -> DataFrame:
    """Days between each person's first two sales lines; two lines of one order are a repeat after 0 days."""
    rows = fact.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp"
    )
    return _first_two_gap(rows, [F.col("order_purchase_timestamp").asc_nulls_first(), F.col("order_id")])


def purchase_velocity_by_order(fact: DataFrame) -> DataFrame:
    """Days between each person's first two orders; several lines of one order count once."""
    rows = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", "order_id", "order_purchase_timestamp")
        .distinct()
    )
    return _first_two_gap(rows, [F.col("order_purchase_timestamp").asc_nulls_first(), F.col("order_id").asc_nulls_first()])


# ------------------------------------------------------------------ acquisition


def acquisition_growth(fact: DataFrame) -> DataFrame:
    """New persons per month of first purchase, with month-on-month growth.

    The global ``lag`` runs over one row per month present, a table bounded by
    the calendar rather than by the data.
    """
    firsts = (
        fact.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min("order_purchase_timestamp").alias("first_purchase"))
    )
    monthly = firsts.groupBy(year_month("first_purchase").alias("acquisition_period")).agg(
        F.count(F.lit(1)).alias("new_customers_acquired")
    )
    prev = F.lag("new_customers_acquired").over(Window.orderBy("acquisition_period"))
    return (
        monthly.withColumn("_prev", prev)
        .select(
            "acquisition_period",
            "new_customers_acquired",
            F.coalesce("_prev", F.lit(0).cast("long")).alias("previous_month_acquisition"),
            F.coalesce(
                exact_ratio(F.col("new_customers_acquired") - F.col("_prev"), F.col("_prev"), factor=100),
                F.lit(0).cast("decimal(10,2)"),
            ).alias("mom_acquisition_growth_percentage"),
        )
    )


# ----------------------------------------------------------------- city density


def city_density(dim_customer: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` cities by distinct persons, with their share of all persons."""
    total = dim_customer.agg(F.countDistinct("customer_unique_id").alias("_all"))
    per_city = dim_customer.groupBy(
        F.upper(F.trim("customer_state")).alias("customer_state"),
        F.lower(F.trim("customer_city")).alias("customer_city"),
    ).agg(F.countDistinct("customer_unique_id").alias("total_unique_customers"))
    return (
        per_city.crossJoin(F.broadcast(total))
        .select(
            "customer_state",
            "customer_city",
            "total_unique_customers",
            exact_ratio("total_unique_customers", "_all", factor=100).alias("market_share_percentage"),
        )
        .orderBy(F.desc("total_unique_customers"), F.asc_nulls_first("customer_state"),
                 F.asc_nulls_first("customer_city"))
        .limit(n)
    )


# ------------------------------------------------------------ first basket LTV


def first_basket_ltv(fact: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    """Mean lifetime value and orders of persons by the categories of their first basket."""
    lines = fact.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", "order_id", "product_id", "item_price", "order_purchase_timestamp"
    )
    lifetime = lines.groupBy("customer_unique_id").agg(
        F.sum("item_price").alias("ltv"), F.countDistinct("order_id").alias("orders")
    )
    earliest = Window.partitionBy("customer_unique_id").orderBy(F.col("order_purchase_timestamp"))
    basket = (
        lines.where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("_r", F.rank().over(earliest))
        .where(F.col("_r") == 1)
        .join(dim_product.select("product_id", "product_category"), "product_id")
        .select("customer_unique_id", F.col("product_category").alias("entry_product_category"))
        .distinct()
    )
    per_category = basket.join(lifetime, "customer_unique_id").groupBy("entry_product_category").agg(
        F.count(F.lit(1)).alias("total_customers_onboarded"),
        F.sum("ltv").alias("_ltv"),
        F.sum("orders").alias("_orders"),
    )
    return (
        per_category.select(
            "entry_product_category",
            "total_customers_onboarded",
            exact_ratio("_ltv", "total_customers_onboarded", precision=20).alias("average_lifetime_value"),
            exact_ratio("_orders", "total_customers_onboarded").alias("average_lifetime_orders"),
        )
        .orderBy(F.desc("average_lifetime_value"), F.asc_nulls_first("entry_product_category"))
        .limit(n)
    )


# -------------------------------------------------------------- executive KPIs

KPI_NAMES = (
    "Total Registered Customers",
    "Total Transactional Sales",
    "Average Item Basket Price",
    "Total Reviews Logged",
    "Average Customer Rating Score",
    "Total Gross Orders Placed",
    "Total Unique Products in Catalog",
    "Total Unique Buying Hubs (Cities)",
)


def executive_kpis(fact: DataFrame, dim_customer: DataFrame, dim_review: DataFrame,
                   dim_product: DataFrame) -> DataFrame:
    """Eight headline figures as (name, value) rows: one aggregate per view, then unpivoted."""
    money = "decimal(20,2)"
    c = dim_customer.agg(
        F.countDistinct("customer_unique_id").cast(money).alias("Total Registered Customers"),
        F.countDistinct("customer_city").cast(money).alias("Total Unique Buying Hubs (Cities)"),
    )
    f = fact.agg(
        F.sum("item_price").cast(money).alias("Total Transactional Sales"),
        exact_ratio(F.sum("item_price"), F.count("item_price"), precision=20).alias("Average Item Basket Price"),
        F.countDistinct("order_id").cast(money).alias("Total Gross Orders Placed"),
    )
    r = dim_review.agg(
        F.countDistinct("review_id").cast(money).alias("Total Reviews Logged"),
        exact_ratio(F.sum("review_score"), F.count("review_score"), precision=20).alias(
            "Average Customer Rating Score"
        ),
    )
    p = dim_product.agg(F.count("product_id").cast(money).alias("Total Unique Products in Catalog"))
    one_row = c.crossJoin(f).crossJoin(r).crossJoin(p)
    return one_row.unpivot([], [F.col(f"`{k}`") for k in KPI_NAMES], "kpi_name", "metric_value").select(
        "kpi_name", F.col("metric_value").cast(money).alias("metric_value")
    )


# ------------------------------------------------------------- monthly revenue


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, transactions (distinct accounts, one per order) and active persons per month."""
    dated = fact.where(F.col("order_purchase_timestamp").isNotNull())
    return dated.groupBy(
        F.year("order_purchase_timestamp").alias("order_year"),
        F.month("order_purchase_timestamp").alias("order_month"),
    ).agg(
        F.date_format(F.min("order_purchase_timestamp"), "yyyy-MM").alias("performance_period"),
        F.sum("item_price").cast("decimal(20,2)").alias("total_sales_revenue"),
        F.countDistinct("customer_id").alias("total_order_transactions"),
        F.countDistinct("customer_unique_id").alias("total_unique_customers_active"),
    )


# ----------------------------------------------------------------- price tiers

def price_band(price: Column) -> Column:
    return band(
        None,
        [(price < 50, "Below 50"), (price <= 100, "50-100"), (price <= 500, "100-500")],
        "Above 500",
    )


def price_tiers(main: DataFrame) -> DataFrame:
    """Rows of the analytical table per item price band."""
    return main.groupBy(price_band(F.col("item_price")).alias("cost_range")).agg(
        F.count("product_id").alias("total_products")
    )


# ------------------------------------------------------- category revenue share


def category_revenue_share(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each category's revenue and share of all revenue; the grand total is a one-row broadcast."""
    per_category = (
        fact.select("product_id", "item_price")
        .join(dim_product.select("product_id", "product_category"), "product_id", "left")
        .groupBy("product_category")
        .agg(F.sum("item_price").cast("decimal(20,2)").alias("total_sales_revenue"))
    )
    grand = fact.agg(F.sum("item_price").cast("decimal(20,2)").alias("global_grand_total_revenue"))
    return per_category.crossJoin(F.broadcast(grand)).select(
        "product_category",
        "total_sales_revenue",
        "global_grand_total_revenue",
        exact_ratio("total_sales_revenue", "global_grand_total_revenue", factor=100).alias(
            "revenue_contribution_percentage"
        ),
    )


# ------------------------------------------------------------ category by year


def _sign_label(x: Column, pos: str, neg: str, zero: str) -> Column:
    return F.when(x > 0, pos).when(x < 0, neg).otherwise(zero)


def category_yoy(main: DataFrame) -> DataFrame:
    """Yearly sales per category against the category's mean year and its previous year present."""
    yearly = main.groupBy(
        F.date_format("order_purchase_timestamp", "yyyy").alias("order_year"), "product_category"
    ).agg(F.sum("item_price").cast("decimal(20,2)").alias("current_sales"))
    whole = Window.partitionBy("product_category")
    ordered = Window.partitionBy("product_category").orderBy("order_year")
    sum_w = F.sum("current_sales").over(whole).cast("decimal(22,2)")
    n_w = F.count(F.lit(1)).over(whole).cast("decimal(22,2)")
    avg_sales = F.round(sum_w / n_w, 6).cast("decimal(26,6)")
    py = F.lag("current_sales").over(ordered)
    out = yearly.select(
        "order_year",
        "product_category",
        "current_sales",
        avg_sales.alias("avg_sales"),
        py.alias("_py"),
    )
    diff_avg = (F.col("current_sales") - F.col("avg_sales")).cast("decimal(26,6)")
    diff_py = (F.col("current_sales") - F.col("_py")).cast("decimal(20,2)")
    return out.select(
        "order_year",
        "product_category",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        _sign_label(diff_avg, "ABOVE AVG", "BELOW AVG", "AVG").alias("avg_change"),
        F.coalesce("_py", F.lit(0).cast("decimal(20,2)")).alias("py_sales"),
        F.coalesce(diff_py, F.lit(0).cast("decimal(20,2)")).alias("diff_py"),
        F.when(F.col("_py").isNull(), "NO CHANGE")
        .otherwise(_sign_label(diff_py, "INCREASE", "DECREASE", "NO CHANGE"))
        .alias("py_change"),
    )


# ------------------------------------------------------------------ RFM scores


def rfm_metrics(main: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Per person of the analytical table: recency to the table's last purchase, orders and spend.

    ``keep`` may store the totals per person, which are read twice, so that ``main`` is read once.
    """
    totals = keep(main.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum(F.col("item_price") + F.col("freight_value")).cast("decimal(20,2)").alias("monetary"),
    ))
    last = totals.agg(F.max("_last").alias("_dataset_last"))
    return totals.where(F.col("customer_unique_id").isNotNull()).crossJoin(F.broadcast(last)).select(
        "customer_unique_id",
        days_between("_last", "_dataset_last").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_order() -> dict[str, list[Column]]:
    """Sort order of each score: recency descending, the others ascending, so 5 is best."""
    return {
        "r_score": [F.col("recency").desc_nulls_last(), F.col("customer_unique_id").asc()],
        "f_score": [F.col("frequency").asc_nulls_first(), F.col("customer_unique_id").asc()],
        "m_score": [F.col("monetary").asc_nulls_first(), F.col("customer_unique_id").asc()],
    }


def rfm_person_scores(metrics: DataFrame, buckets: int | None = None) -> DataFrame:
    """Exact quintiles per person, 5 best; ties broken by person id.

    ``metrics`` must be stored (deterministic), see :func:`global_rank`.
    """
    scored = add_tiles(metrics, "customer_unique_id", rfm_order(), n=5, buckets=buckets)
    return scored.withColumn(
        "rfm_cell", F.concat_ws("", F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                F.col("m_score").cast("string"))
    )


def rfm_scores(main: DataFrame, person_scores: DataFrame) -> DataFrame:
    """The person's scores joined back to each of their analytical rows."""
    return (
        main.where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", "customer_segment", "product_category")
        .join(person_scores, "customer_unique_id")
        .select(
            "customer_unique_id",
            "recency",
            "frequency",
            "monetary",
            "r_score",
            "f_score",
            "m_score",
            "rfm_cell",
            "customer_segment",
            "product_category",
        )
    )


def approx_rfm_scores(metrics: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """Quintiles from approximate boundaries: no global sort; equal metrics share a score."""
    scored = approx_tiles(
        metrics,
        {
            "r_score": -F.col("recency"),
            "f_score": F.col("frequency"),
            "m_score": F.col("monetary"),
        },
        n=5,
        relative_error=relative_error,
    )
    return scored.select("customer_unique_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score")


# --------------------------------------------------------------- dashboards


def segment_summary(segments: DataFrame) -> DataFrame:
    """Persons, orders and spend per value segment."""
    return segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_orders").cast("long").alias("orders"),
        F.sum("total_spend").cast("decimal(20,2)").alias("total_spend"),
    ).withColumn("average_spend", exact_ratio("total_spend", "customers", precision=20))


def supply_demand_by_state(dim_customer: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Distinct customers against distinct sellers per state (full outer match)."""
    demand = dim_customer.groupBy(F.col("customer_state").alias("state")).agg(
        F.countDistinct("customer_unique_id").alias("customers")
    )
    supply = dim_seller.groupBy(F.coalesce("seller_state", F.lit("Unknown")).alias("state")).agg(
        F.countDistinct("seller_id").alias("sellers")
    )
    joined = demand.join(supply, "state", "full")
    customers = F.coalesce("customers", F.lit(0).cast("long"))
    sellers = F.coalesce("sellers", F.lit(0).cast("long"))
    return joined.select(
        "state",
        customers.alias("customers"),
        sellers.alias("sellers"),
        exact_ratio(customers, sellers, precision=20).alias("customers_per_seller"),
    )


def delivery_vs_review(main: DataFrame) -> DataFrame:
    """Delivery time by review score, lateness rate and the overall delivery-score correlation."""
    pairs = (
        main.where(F.col("actual_delivery_days").isNotNull() & F.col("review_score").isNotNull())
        .select("order_id", "review_id", "review_score", "actual_delivery_days", "days_before_or_after_estimate")
        .distinct()
    )
    corr = pairs.agg(F.corr(F.col("actual_delivery_days").cast("double"),
                            F.col("review_score").cast("double")).alias("_corr"))
    corr = corr.select(
        F.when(F.isnan("_corr"), None).otherwise(F.round("_corr", 6)).alias("delivery_score_correlation")
    )
    per_score = pairs.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("actual_delivery_days").cast("long")).alias("_days"),
        F.max("actual_delivery_days").cast("int").alias("max_delivery_days"),
        F.count(F.when(F.col("days_before_or_after_estimate") < 0, 1)).alias("_late"),
    )
    return per_score.crossJoin(F.broadcast(corr)).select(
        "review_score",
        "reviews",
        exact_ratio("_days", "reviews").alias("average_delivery_days"),
        "max_delivery_days",
        exact_ratio("_late", "reviews", factor=100).alias("late_percentage"),
        "delivery_score_correlation",
    )


# ------------------------------------------------------------ further reports


def seller_scorecard(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller: revenue, lines, orders, mean order review and late-delivery share.

    Lines are first reduced to one row per (seller, order), so the review mean
    and lateness count each order once.
    """
    per_order = (
        fact.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.sum("item_price").alias("_revenue"),
            F.count(F.lit(1)).alias("_lines"),
            F.max("avg_review_score").alias("_score"),
            F.max("order_delivered_customer_date").alias("_delivered"),
            F.max("order_estimated_delivery_date").alias("_estimated"),
        )
    )
    delivered = F.col("_delivered").isNotNull()
    late = delivered & (F.to_date("_delivered") > F.to_date("_estimated"))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("_lines").cast("long").alias("sales_lines"),
        F.countDistinct("order_id").alias("orders"),
        F.avg(F.when(F.col("_score") != 0, F.col("_score"))).alias("avg_review_score"),
        F.count(F.when(late, 1)).alias("_late"),
        F.count(F.when(delivered, 1)).alias("_delivered_n"),
    )
    state = dim_seller.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    return per_seller.join(state, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "revenue",
        "sales_lines",
        "orders",
        "avg_review_score",
        exact_ratio("_late", "_delivered_n", factor=100).alias("late_percentage"),
    )


def _delivered_orders(fact: DataFrame) -> DataFrame:
    return (
        fact.where(
            F.col("customer_unique_id").isNotNull()
            & F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
        )
        .select(
            "order_id",
            "customer_unique_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .distinct()
    )


def state_delivery_performance(fact: DataFrame, dim_customer_latest: DataFrame) -> DataFrame:
    """Delivery speed and lateness per customer state, over distinct delivered orders."""
    orders = _delivered_orders(fact).join(
        dim_customer_latest.select("customer_unique_id", "customer_state"), "customer_unique_id", "left"
    )
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    per_state = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(days.cast("long")).alias("_days"),
        F.count(F.when(late, 1)).alias("late_orders"),
    )
    return per_state.select(
        "customer_state",
        "delivered_orders",
        exact_ratio("_days", "delivered_orders").alias("average_delivery_days"),
        "late_orders",
        exact_ratio("late_orders", "delivered_orders", factor=100).alias("late_percentage"),
    )


def delivery_outliers(fact: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` slowest delivered orders with their review score (a distributed top-k)."""
    orders = (
        fact.where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .select(
            "order_id",
            "customer_unique_id",
            days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
            days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_late"),
            "avg_review_score",
        )
        .distinct()
    )
    return orders.orderBy(F.desc("delivery_days"), F.asc("order_id"), F.asc_nulls_first("customer_unique_id")).limit(n)


def payment_reconciliation(orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from their items' price plus freight.

    Items and payments are reduced per order and joined to the orders on
    ``order_id``: three sides of one hash partitioning.
    """
    items = order_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(20,2)").alias("_items"),
        F.count(F.lit(1)).alias("line_count"),
    )
    paid = payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("_paid"),
        F.count(F.lit(1)).alias("payment_rows"),
    )
    zero = F.lit(0).cast("decimal(20,2)")
    joined = orders.select("order_id", "order_status").join(items, "order_id", "left").join(paid, "order_id", "left")
    out = joined.select(
        "order_id",
        "order_status",
        F.coalesce("_items", zero).alias("items_total"),
        F.coalesce("_paid", zero).alias("paid_total"),
        F.coalesce("line_count", F.lit(0).cast("long")).alias("line_count"),
        F.coalesce("payment_rows", F.lit(0).cast("long")).alias("payment_rows"),
    )
    return out.where(F.col("items_total") != F.col("paid_total")).select(
        "order_id",
        "order_status",
        "items_total",
        "paid_total",
        (F.col("paid_total") - F.col("items_total")).cast("decimal(21,2)").alias("difference"),
        "line_count",
        "payment_rows",
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Persons of each monthly acquisition cohort who buy again, by months since acquisition.

    Lines are first reduced to distinct (person, month) pairs, so the per-person
    window sees at most one row per calendar month.
    """
    months = (
        fact.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    tagged = months.withColumn("_first", first).select(
        F.date_format("_first", "yyyy-MM").alias("cohort"),
        ((F.year("month") - F.year("_first")) * 12 + (F.month("month") - F.month("_first"))).cast("int").alias(
            "months_since"
        ),
    )
    counts = tagged.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size)


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment value and count per payment type and purchase month."""
    joined = payments.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
    return joined.groupBy(year_month("order_purchase_timestamp").alias("period"), "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("mean_installments"),
    )


def customer_profile(dim_latest: DataFrame, segments: DataFrame, retention: DataFrame,
                     person_scores: DataFrame) -> DataFrame:
    """One row per person: latest location, lifecycle, both segmentations and the RFM cell."""
    return (
        dim_latest.select("customer_unique_id", "customer_city", "customer_state", "total_orders_placed")
        .join(
            segments.where(F.col("customer_unique_id").isNotNull()).select(
                "customer_unique_id", "total_spend", "recency_days", F.col("customer_segment").alias("value_segment")
            ),
            "customer_unique_id",
            "left",
        )
        .join(
            retention.where(F.col("customer_unique_id").isNotNull()).select(
                "customer_unique_id", F.col("customer_segment").alias("retention_segment")
            ),
            "customer_unique_id",
            "left",
        )
        .join(person_scores.select("customer_unique_id", "rfm_cell"), "customer_unique_id", "left")
    )


def approx_persons_by_month(fact: DataFrame, dim_latest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active persons and their states per month, with HyperLogLog++ sketches."""
    active = (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .select(
            F.year("order_purchase_timestamp").alias("order_year"),
            F.month("order_purchase_timestamp").alias("order_month"),
            "customer_unique_id",
        )
        .join(dim_latest.select("customer_unique_id", "customer_state"), "customer_unique_id", "left")
    )
    return active.groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_active_customers"),
        F.approx_count_distinct(F.when(F.col("customer_unique_id").isNotNull(), F.col("customer_state")), rsd).alias(
            "approx_states"
        ),
    )


def approx_price_percentiles(fact: DataFrame, dim_product: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per category, from mergeable sketches."""
    lines = fact.select("product_id", "item_price").join(
        dim_product.select("product_id", "product_category"), "product_id", "left"
    )
    return lines.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("item_price", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "product_category",
        "lines",
        F.col("_p")[0].cast("decimal(10,2)").alias("p50_price"),
        F.col("_p")[1].cast("decimal(10,2)").alias("p90_price"),
    )


def review_response_times(reviews: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How long reviews wait for an answer, per review score.

    Per score (NULL is a group): reviews, mean and longest calendar days from
    creation to answer over answered reviews (2 dp), and the percentage of
    answered reviews answered more than ``late_after_days`` days after creation.
    """
    days = days_between("review_creation_date", "review_answer_timestamp")
    per_score = reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(days).alias("_answered"),
        F.sum(days.cast("long")).alias("_days"),
        F.max(days).cast("int").alias("max_answer_days"),
        F.count(F.when(days > late_after_days, 1)).alias("_late"),
    )
    return per_score.select(
        "review_score",
        "reviews",
        exact_ratio("_days", "_answered").alias("average_answer_days"),
        "max_answer_days",
        exact_ratio("_late", "_answered", factor=100).alias("late_answer_percentage"),
    )


def seller_customer_state_flows(fact: DataFrame, dim_seller: DataFrame, dim_latest: DataFrame) -> DataFrame:
    """Delivered shipments per (seller state, customer state): count, mean delivery days, late share.

    A shipment is a distinct (order, seller) of the fact with purchase and
    delivery times; each seller's state is the greatest of its dimension rows
    and each person's state comes from their latest customer record.
    """
    shipments = (
        fact.where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
                   & F.col("seller_id").isNotNull())
        .select(
            "order_id",
            "seller_id",
            "customer_unique_id",
            days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
            (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
        )
        .distinct()
    )
    sellers = dim_seller.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    persons = dim_latest.select("customer_unique_id", "customer_state")
    flows = (
        shipments.join(sellers, "seller_id", "left")
        .join(persons, "customer_unique_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum(F.col("days").cast("long")).alias("_days"),
            F.count(F.when(F.col("late"), 1)).alias("_late"),
        )
    )
    return flows.select(
        "seller_state",
        "customer_state",
        "shipments",
        exact_ratio("_days", "shipments").alias("average_delivery_days"),
        exact_ratio("_late", "shipments", factor=100).alias("late_percentage"),
    )


def freight_share_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Freight against item price per product category and purchase month.

    Per (category, 'yyyy-MM' month of purchase): lines, item revenue, freight,
    freight as a percentage of revenue (2 dp, NULL when revenue is 0) and the
    percentage of lines shipped without freight (2 dp).  A product missing from
    the product dimension is a NULL category.
    """
    lines = (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .select("product_id", "item_price", "freight_value", year_month("order_purchase_timestamp").alias("period"))
        .join(dim_product.select("product_id", "product_category"), "product_id", "left")
    )
    per = lines.groupBy("product_category", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
        F.count(F.when(F.col("freight_value") == 0, 1)).alias("_free"),
    )
    return per.select(
        "product_category",
        "period",
        "lines",
        "revenue",
        "freight",
        exact_ratio("freight", "revenue", factor=100).alias("freight_share_percentage"),
        exact_ratio("_free", "lines", factor=100).alias("zero_freight_percentage"),
    )


def price_band_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How products sell in each price band of each category.

    Per (price band of the line, category): item revenue, lines, different orders, freight as
    a percentage of revenue (2 dp, NULL when revenue is 0) and the mean review score of the
    reviewed orders, each counted once (NULL when there are none; a score of 0 means no
    review).  A product missing from the product dimension is a NULL category.
    """
    keys = ["cost_range", "product_category"]
    by_order = (
        fact.select("order_id", "product_id", "item_price", "freight_value", "avg_review_score", price_band(F.col("item_price")).alias("cost_range"))
        .join(dim_product.select("product_id", "product_category"), "product_id", "left")
        .groupBy(*keys, "order_id")
        .agg(
            F.sum("item_price").alias("_revenue"), F.sum("freight_value").alias("_freight"), F.count(F.lit(1)).alias("_lines"),
            F.max(F.when(F.col("avg_review_score") > 0, F.col("avg_review_score"))).alias("_score"),  # the same on all lines of an order
        )
    )
    per = by_order.groupBy(*keys).agg(
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"), F.sum("_lines").alias("sales_lines"), F.count("order_id").alias("orders"),
        F.sum("_freight").cast("decimal(20,2)").alias("_freight"), F.avg("_score").cast("double").alias("average_review_score"),
    )
    return per.select(
        *keys, "revenue", "sales_lines", "orders",
        exact_ratio("_freight", "revenue", precision=20, factor=100).alias("freight_percentage"), "average_review_score",
    )
