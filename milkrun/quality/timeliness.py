"""Feed SLA checks: producers are due within a day, pickups and lots on the same day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.operators.joins import union_by_name
from milkrun.schemas import LOT_FEED, PICKUP_FEED, Tables

# Business date expression for each feed with a same-day SLA.
_BUSINESS_DAY = {
    PICKUP_FEED: "CAST(data_hora_coleta AS DATE)",
    LOT_FEED: "data_recebimento",
}


def check_freshness(
    feeds: Tables, as_of: datetime, max_age_hours: float = 24
) -> DataFrame:
    """Return one row per feed indicating whether it was stale at `as_of`.

    A same-day feed is stale unless it has delivered a row for that business date. Any other feed
    is stale if its last delivery is more than `max_age_hours` old. A feed with no deliveries is
    always stale.
    """
    age_hours_sql = (
        "double(CAST(as_of - last_received AS DECIMAL(20, 6))) / 3600 AS age_hours"
    )
    today = f"DATE '{as_of.date()}'"
    has_today = f"newest_day = {today}"
    is_recent = f"age_hours <= {max_age_hours}"

    def check_feed(name: str, feed: DataFrame) -> DataFrame:
        business_date = _BUSINESS_DAY.get(name, "CAST(NULL AS DATE)")
        is_fresh = has_today if name in _BUSINESS_DAY else is_recent
        return (
            feed.filter(F.col("recebido_em") <= timestamp_ntz_literal(as_of))
            .selectExpr(
                "max(recebido_em) AS last_received",
                f"max({business_date}) FILTER (WHERE {business_date} <= {today}) AS newest_day",
            )
            .withColumn("as_of", timestamp_ntz_literal(as_of))
            .selectExpr(
                f"'{name}' AS table_name", "last_received", age_hours_sql, "newest_day"
            )
            .withColumn("stale", F.expr(f"({is_fresh}) IS NOT TRUE"))
        )

    return union_by_name(check_feed(name, feed) for name, feed in feeds.items())


def summarize_arrival_delays(feeds: Tables) -> DataFrame:
    """Count on-time, late, future-dated and undated rows per same-day feed and arrival date.

    Rows are pre-aggregated by delay in days, so the exact median needs only one row per delay.
    """
    delays = union_by_name(
        feed.selectExpr(
            f"'{name}' AS table_name",
            "CAST(recebido_em AS DATE) AS received_day",
            f"datediff(CAST(recebido_em AS DATE), {_BUSINESS_DAY[name]}) AS delay",
        )
        for name, feed in feeds.items()
    )
    return (
        delays.groupBy("table_name", "received_day", "delay")
        .agg(F.expr("count(*) AS n"))
        .groupBy("table_name", "received_day")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(IF(delay = 0, n, 0)) AS same_day"),
            F.expr("sum(IF(delay > 0, n, 0)) AS late"),
            F.expr("sum(IF(delay < 0, n, 0)) AS future_dated"),
            F.expr("sum(IF(delay IS NULL, n, 0)) AS undated"),
            F.expr("max(delay) FILTER (WHERE delay > 0) AS max_days_late"),
            F.expr(
                "percentile(delay, 0.5, n) FILTER (WHERE delay > 0) AS median_days_late"
            ),
        )
    )
