"""Customer value and retention metrics.

Events are pre-aggregated to one row per customer, or per customer and day or week, so that high-volume accounts do
not skew window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, sum_money, to_cents
from tillflow.functions.times import utc_date, utc_week
from tillflow.operators.events import purchases
from tillflow.operators.graphs import connected_components
from tillflow.operators.quantiles import quantile, ranked_values
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.sources.workspace import materialize


def customer_profiles(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per customer with first and last seen times, view counts, top category, sale count and revenue.

    Anonymous views are attributed to a customer if exactly one customer signed in during the session.
    """
    by_session = drop_missing(views, "session_id", "customer_id").groupBy("session_id")
    sessions = by_session.agg(
        F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("other")
    )
    session_owners = materialize(sessions.where("customer_id = other").drop("other"))
    attributed_views = (
        views.where(F.isnull("customer_id"))
        .drop("customer_id")
        .join(session_owners, "session_id")
    )
    view_cols = ("customer_id", "event_time", "category")
    events = union_by_name(
        views.select(*view_cols, F.lit(False).alias("is_anonymous")),
        attributed_views.select(*view_cols, F.lit(True).alias("is_anonymous")),
        sales.select("customer_id", "event_time", to_cents("total").alias("cents")),
    )
    by_category = drop_missing(events, "customer_id").groupBy("customer_id", "category")
    category_stats = by_category.agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("is_anonymous").alias("view_count"),
        F.count_if("is_anonymous").alias("anonymous_views"),
        F.count("cents").alias("sale_count"),
        F.sum("cents").alias("cents"),
    )
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("view_count"), "category")
    )
    return category_stats.groupBy("customer_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("view_count").alias("view_count"),
        F.sum("anonymous_views").alias("anonymous_views"),
        F.min(category_sort_key)["category"].alias("top_category"),
        F.sum("sale_count").alias("sale_count"),
        from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("revenue"),
    )


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per buyer. Recency is relative to the dataset's latest purchase."""
    by_customer = purchases(sales).groupBy("customer_id")
    customers = materialize(
        by_customer.agg(
            utc_date(F.max("event_time")).alias("last_date"),
            F.count("*").alias("frequency"),
            sum_money("total").alias("monetary"),
        )
    )
    recency = F.datediff(customers.agg(F.max("last_date")).scalar(), "last_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(sales: DataFrame, num_levels: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to `num_levels` by the fraction of customers with a strictly worse value.

    That fraction reaches k / num_levels exactly when a value exceeds the corresponding quantile, so a few exact
    quantiles replace a global ranking of customers.
    """
    customers = compute_rfm_metrics(sales)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    metric_map = F.create_map(
        *(
            expr
            for name, metric in metrics.items()
            for expr in (F.lit(name), metric.cast("double"))
        )
    )
    ranked = ranked_values(
        customers.select(F.explode(metric_map).alias("score", "merit")),
        ["score"],
        "merit",
    )
    quantiles = F.array(
        *(quantile("merit", level, num_levels) for level in range(1, num_levels))
    )
    thresholds = dict(ranked.groupBy("score").agg(quantiles).collect())

    def score_metric(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return customers.withColumns({name: score_metric(name) for name in metrics})


def weekly_cohorts(sales: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the UTC week of first purchase."""
    customer_weeks = (
        purchases(sales)
        .groupBy("customer_id", utc_week("event_time").alias("week"))
        .agg(F.sum(to_cents("total")).alias("cents"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    week_number = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    )
    cohort_stats = customer_weeks.groupBy("cohort_week", week_number).agg(
        F.count("*").alias("active_customers"),
        from_cents(F.sum("cents")).alias("revenue"),
    )
    cohorts = cohort_stats.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_week"))
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )


def active_customers(
    views: DataFrame, sales: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct customer counts per platform over trailing `spans` of UTC days, plus new customer counts.

    Each active day counts its customer until the window expires or their next active day starts. A running sum of
    these entries and exits avoids exploding every active day into all the windows that contain it.
    """
    event_cols = ("platform", "customer_id", "event_time")
    events = drop_missing(
        union_by_name(views.select(*event_cols), sales.select(*event_cols)), *event_cols
    )
    active_days = events.select(
        "platform", "customer_id", utc_date("event_time").alias("day")
    ).distinct()
    customer_window = Window.partitionBy("platform", "customer_id").orderBy("day")
    intervals = active_days.select(
        "platform",
        "day",
        F.least(
            F.datediff(F.lead("day").over(customer_window), "day"), F.lit(max(spans))
        ).alias("days_to_next"),
        F.lag("day").over(customer_window).isNull().alias("is_new"),
    )
    interval_counts = intervals.groupBy("platform", "day", "days_to_next").agg(
        F.count("*").alias("customers"), F.count_if("is_new").alias("new_customers")
    )

    # Span 0 marks an entry into all windows. Any other span marks an exit from the window of that length.
    boundaries = interval_counts.withColumn("span", F.explode(F.lit([0, *spans])))
    activity_date = F.date_add("day", F.least("span", "days_to_next")).alias(
        "activity_date"
    )

    def sum_for_span(span: int, count_col: str = "customers") -> Column:
        return F.sum(F.when(F.col("span") == span, F.col(count_col)).otherwise(0))

    deltas = boundaries.groupBy("platform", activity_date).agg(
        *(
            (sum_for_span(0) - sum_for_span(span)).alias(f"active_{span}d")
            for span in spans
        ),
        sum_for_span(0, "new_customers").alias("new_customers"),
        sum_for_span(0).alias("entered"),
    )
    cumulative_window = Window.partitionBy("platform").orderBy("activity_date")
    counts = deltas.withColumns(
        {
            f"active_{span}d": F.sum(f"active_{span}d").over(cumulative_window)
            for span in spans
        }
    )
    return counts.where(F.col("entered") > 0).drop("entered")


def find_linked_groups(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Group customers transitively linked by shared sessions, returning each customer's group ID, size and revenue."""
    session_customers = drop_missing(views, "session_id", "customer_id").select(
        "session_id", "customer_id"
    )
    # Linking a session's customers to one hub gives the same connected components as linking every pair.
    sessions = session_customers.groupBy("session_id").agg(
        F.min("customer_id").alias("hub"), F.max("customer_id").alias("other")
    )
    shared_sessions = materialize(
        sessions.where(F.col("hub") != F.col("other")).drop("other")
    )
    edges = session_customers.join(shared_sessions, "session_id").select(
        F.col("hub").alias("a"), F.col("customer_id").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")

    events = union_by_name(
        views.select("customer_id"), sales.select("customer_id", "total")
    )
    customer_spend = (
        drop_missing(events, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum(to_cents("total")).alias("cents"))
    )
    customers = materialize(customer_spend.join(components, "customer_id", "left"))
    linked = drop_missing(customers, "component")
    groups = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("cents").alias("cents"),
    )
    singleton_cols = {"group_id": F.col("customer_id"), "group_size": F.lit(1)}
    singletons = customers.where(F.isnull("component")).withColumns(singleton_cols)
    return union_by_name(
        linked.drop("cents").join(materialize(groups), "component"), singletons
    ).select(
        "customer_id",
        "group_id",
        "group_size",
        from_cents(F.coalesce("cents", F.lit(0))).alias("group_revenue"),
    )
