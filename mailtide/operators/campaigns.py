"""Campaign performance metrics, computed from the totals reported by the mail provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc

from mailtide.functions.numbers import floor_power_of_two, rate
from mailtide.functions.times import start_of_week
from mailtide.operators.ranking import rank_top_n
from mailtide.settings import DEFAULTS


def add_campaign_rates(campaigns: DataFrame) -> DataFrame:
    """Add ``open_rate`` (opens/sends), ``click_rate`` (clicks/opens) and ``ctr`` (clicks/sends)."""
    return campaigns.withColumns(
        {
            "open_rate": rate("total_opens", "total_sent"),
            "click_rate": rate("total_clicks", "total_opens"),
            "ctr": rate("total_clicks", "total_sent"),
        }
    )


def get_recent_campaigns(
    campaigns: DataFrame, limit: int = DEFAULTS.latest_campaigns
) -> DataFrame:
    """Return the latest ``limit`` campaigns, without their subject and body.

    Null dates sort last, and ties go to the higher id.
    """
    latest = rank_top_n(
        campaigns.drop("subject", "body"), limit, desc("sent_date"), desc("campaign_id")
    )
    return latest.select(
        "campaign_id",
        "place",
        "campaign_name",
        "target_segment",
        "sent_date",
        "total_sent",
        "total_opens",
        "total_clicks",
        "conversion_rate",
    )


def rates_by_target_segment(campaign_rates: DataFrame) -> DataFrame:
    """Compute the unweighted mean open and click rates for each non-null target segment."""
    return (
        campaign_rates.filter(col("target_segment").isNotNull())
        .groupBy("target_segment")
        .agg(
            count("*").alias("campaigns"),
            avg("open_rate").alias("avg_open_rate"),
            avg("click_rate").alias("avg_click_rate"),
        )
    )


def open_rate_by_date(
    campaign_rates: DataFrame, limit: int = DEFAULTS.latest_campaigns
) -> DataFrame:
    """Return the date and open rate of the oldest ``limit`` campaigns, ranked in ``place``."""
    open_rates = campaign_rates.select("campaign_id", "sent_date", "open_rate")
    return rank_top_n(open_rates, limit, asc_nulls_last("sent_date"), "campaign_id")


def open_rate_by_week(campaign_rates: DataFrame) -> DataFrame:
    """Compute the mean and pooled campaign open rates per week. Weeks start on Sunday."""
    return (
        campaign_rates.dropna(subset=["sent_date", "open_rate"])
        .groupBy(start_of_week("sent_date").alias("week_start"))
        .agg(
            count("*").alias("campaigns"),
            F.sum("total_sent").alias("total_sent"),
            F.sum("total_opens").alias("total_opens"),
            avg("open_rate").alias("avg_open_rate"),
        )
        .withColumn("pooled_open_rate", rate("total_opens", "total_sent"))
    )


def open_rate_by_volume(campaign_rates: DataFrame) -> DataFrame:
    """Aggregate open rates by send volume, using power-of-two buckets."""
    return (
        campaign_rates.filter((col("total_sent") > 0) & col("total_opens").isNotNull())
        .groupBy(floor_power_of_two("total_sent").alias("volume_band"))
        .agg(
            count("*").alias("campaigns"),
            avg("total_sent").alias("avg_sent"),
            avg("open_rate").alias("avg_open_rate"),
            F.min("open_rate").alias("min_open_rate"),
            F.max("open_rate").alias("max_open_rate"),
        )
    )
