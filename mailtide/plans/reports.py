"""Reports on campaigns, send hours and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailtide.operators import campaigns, engagement, journeys, reach
from mailtide.settings import DEFAULTS, Settings
from mailtide.sources.store import Change, Store, replace
from mailtide.sources.tables import CAMPAIGNS, EMAIL_EVENTS, RECIPIENTS, Table

CAMPAIGN_PERFORMANCE = Table(
    "campaign_performance",
    """campaign_id bigint, place int, campaign_name string, target_segment string,
    sent_date timestamp_ntz, total_sent bigint, total_opens bigint, total_clicks bigint,
    conversion_rate double, open_rate double, click_rate double, ctr double""",
)
OPEN_RATE_BY_TARGET = Table(
    "open_rate_by_target", "target_segment string, avg_open_rate double"
)
CLICK_RATE_BY_TARGET = Table(
    "click_rate_by_target", "target_segment string, avg_click_rate double"
)
OPEN_RATE_BY_DATE = Table(
    "open_rate_by_date",
    "campaign_id bigint, sent_date timestamp_ntz, open_rate double, place int",
)
OPEN_RATE_BY_SIZE = Table(
    "open_rate_by_size", "campaign_id bigint, total_sent bigint, open_rate double"
)
RECOMMENDATIONS = Table(
    "recommendations",
    """section string, label string, place int, opens bigint, clicks bigint, base bigint,
    open_rate double, click_rate double""",
)


def analyze_campaign_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the rates of the latest campaigns and publish the four chart series tables."""
    store = Store(spark, data_dir, settings.store_dir)
    store.commit(*build_performance_tables(store, settings))
    return store.read(CAMPAIGN_PERFORMANCE)


def build_performance_tables(store: Store, settings: Settings) -> list[Change]:
    """Build the changes for the latest-campaigns report and its series by target, date and size."""
    latest_rates = _get_latest_campaign_rates(store, settings)
    (report_change,) = store.write(
        replace(latest_rates, CAMPAIGN_PERFORMANCE, OPEN_RATE_BY_SIZE)
    )
    by_target = campaigns.rates_by_target_segment(report_change.rows)
    by_date = campaigns.open_rate_by_date(report_change.rows, settings.latest_campaigns)
    return [
        report_change,
        replace(by_target, OPEN_RATE_BY_TARGET, CLICK_RATE_BY_TARGET),
        replace(by_date, OPEN_RATE_BY_DATE),
    ]


def get_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return send recommendations: the hours with the most opens and each segment's rates."""
    return recommendations(Store(spark, data_dir, settings.store_dir), settings)


def recommendations(store: Store, settings: Settings) -> DataFrame:
    """Build recommendations from the store's current tables."""
    events = store.read(EMAIL_EVENTS)
    recipients = store.read(RECIPIENTS)
    return engagement.build_recommendations(events, recipients, settings.top_hours)


def campaign_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each campaign's open, click and click-through rates from its stored totals."""
    store = Store(spark, data_dir, settings.store_dir)
    rates_df = campaigns.add_campaign_rates(store.read(CAMPAIGNS))
    return rates_df.select(
        "campaign_id", "sent_date", "total_sent", "open_rate", "click_rate", "ctr"
    )


def rates_by_target_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare mean rates per target segment, for the latest campaigns and the full history."""
    store = Store(spark, data_dir, settings.store_dir)

    def aggregate_scope(scope: str, rates_df: DataFrame) -> DataFrame:
        return campaigns.rates_by_target_segment(rates_df).select(
            lit(scope).alias("scope"), "*"
        )

    latest_rates = aggregate_scope(
        "latest", _get_latest_campaign_rates(store, settings)
    )
    return latest_rates.unionByName(
        aggregate_scope("history", campaigns.add_campaign_rates(store.read(CAMPAIGNS)))
    )


def open_rate_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate campaign open rates by week."""
    store = Store(spark, data_dir, settings.store_dir)
    return campaigns.open_rate_by_week(
        campaigns.add_campaign_rates(store.read(CAMPAIGNS))
    )


def volume_vs_open_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open rates by send volume, to show whether larger campaigns have lower rates."""
    store = Store(spark, data_dir, settings.store_dir)
    return campaigns.open_rate_by_volume(
        campaigns.add_campaign_rates(store.read(CAMPAIGNS))
    )


def hourly_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate opens and clicks by hour of day."""
    store = Store(spark, data_dir, settings.store_dir)
    return engagement.compute_hourly_engagement(store.read(EMAIL_EVENTS))


def top_send_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the hours of the day with the most opens."""
    hourly_df = hourly_engagement(spark, data_dir, settings)
    return engagement.get_top_send_hours(hourly_df, settings.top_hours)


def segment_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each segment's opens, clicks and active recipients."""
    store = Store(spark, data_dir, settings.store_dir)
    return engagement.compute_segment_engagement(
        store.read(EMAIL_EVENTS), store.read(RECIPIENTS)
    )


def local_time_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate opens and clicks by weekday and hour in each recipient's local time."""
    store = Store(spark, data_dir, settings.store_dir)
    return engagement.compute_local_time_engagement(
        store.read(EMAIL_EVENTS), store.read(RECIPIENTS)
    )


def segment_top_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the hours with the most opens within each segment."""
    store = Store(spark, data_dir, settings.store_dir)
    events = store.read(EMAIL_EVENTS)
    recipients = store.read(RECIPIENTS)
    return engagement.get_segment_top_hours(events, recipients, settings.top_hours)


def recipient_best_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each recipient's peak engagement hour, for comparison with the predicted hour."""
    store = Store(spark, data_dir, settings.store_dir)
    events = store.read(EMAIL_EVENTS)
    recipients = store.read(RECIPIENTS)
    return engagement.get_recipient_best_hour(events, recipients, settings.policy)


def campaign_segment_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate engagement by campaign and segment, and flag the targeted segments."""
    store = Store(spark, data_dir, settings.store_dir)
    return engagement.compute_campaign_segment_engagement(
        store.read(EMAIL_EVENTS), store.read(CAMPAIGNS), store.read(RECIPIENTS)
    )


def content_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare engagement by subject length and by whether a message contains links and images."""
    store = Store(spark, data_dir, settings.store_dir)
    return engagement.compute_content_engagement(
        store.read(EMAIL_EVENTS), store.read(CAMPAIGNS)
    )


def campaign_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct recipients at each stage of each campaign's send, open and click funnel."""
    store = Store(spark, data_dir, settings.store_dir)
    return journeys.compute_campaign_funnel(
        store.read(EMAIL_EVENTS), store.read(CAMPAIGNS)
    )


def recency_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the open rate by number of days since the recipient's previous email."""
    store = Store(spark, data_dir, settings.store_dir)
    return journeys.compute_recency_engagement(store.read(EMAIL_EVENTS))


def open_delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate send-to-open delay quantiles per segment, to show when rates have stabilized."""
    store = Store(spark, data_dir, settings.store_dir)
    return journeys.estimate_open_delay_quantiles(
        store.read(EMAIL_EVENTS), store.read(RECIPIENTS)
    )


def approx_segment_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct active recipients, openers and clickers per segment and month."""
    store = Store(spark, data_dir, settings.store_dir)
    return reach.segment_reach(store.read(EMAIL_EVENTS), store.read(RECIPIENTS))


def approx_rolling_openers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct openers for each day over rolling 1-, 7- and 30-day windows."""
    store = Store(spark, data_dir, settings.store_dir)
    return reach.rolling_openers(store.read(EMAIL_EVENTS))


def _get_latest_campaign_rates(store: Store, settings: Settings) -> DataFrame:
    latest_campaigns = campaigns.get_recent_campaigns(
        store.read(CAMPAIGNS), settings.latest_campaigns
    )
    return campaigns.add_campaign_rates(latest_campaigns)
