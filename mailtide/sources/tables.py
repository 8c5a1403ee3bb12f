"""Source table definitions: three stored tables, five input tables and the campaign drafts.

Derived tables are declared alongside the job that produces them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, zeroifnull

IDS_PER_PARTITION = 1 << 18
# Partition numbers are taken modulo this value, bounding the directory count even for sparse keys.
MAX_PARTITIONS = 4096


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema (as ``name type`` pairs) and primary key columns.

    A source table (``given=True``) is read from ``<name>.parquet`` in the data directory. Any other
    table is empty until a job writes it. An upsert rewrites only the affected partitions, which are
    id ranges by default, or are defined by the SQL expression in ``partition``.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    given: bool = False
    partition: str | None = None

    @property
    def partition_number(self) -> Column:
        """The expression for each row's partition number, in ``[0, MAX_PARTITIONS)``."""
        partition_expr = expr(
            self.partition or f"{self.key[0]} div {IDS_PER_PARTITION}"
        )
        return pmod(zeroifnull(partition_expr), lit(MAX_PARTITIONS))

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory within a data directory."""
        return f"{self.name}.parquet"

    def fill_out(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as typed nulls."""
        existing_columns = df.columns
        missing = {
            name: dtype
            for name, dtype in self.types.items()
            if name not in existing_columns
        }
        return df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in missing.items()}
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. Spark optimizes away joins against it."""
        return self.fill_out(spark.range(0)).select(self.columns).filter(lit(False))


RECIPIENTS = Table(
    "recipients",
    """recipient_id bigint, email string, signup_date timestamp_ntz, location string,
    timezone string, total_opens bigint, total_clicks bigint, total_purchases bigint,
    engagement_score double, last_contact_date timestamp_ntz, segment string""",
    key=("recipient_id",),
    given=True,
)
CAMPAIGNS = Table(
    "campaigns",
    """campaign_id bigint, campaign_name string, subject string, body string,
    target_segment string, sent_date timestamp_ntz, total_sent bigint, total_opens bigint,
    total_clicks bigint, conversion_rate double""",
    key=("campaign_id",),
    given=True,
)
EMAIL_EVENTS = Table(
    "email_events",
    """event_id bigint, recipient_id bigint, campaign_id bigint, event_type string,
    event_time timestamp_ntz, ip_address string, user_agent string""",
    key=("event_id",),
    given=True,
)
STORED_TABLES = (CAMPAIGNS, RECIPIENTS, EMAIL_EVENTS)

# Tracking messages awaiting ingestion. A redelivered message has the same feed_seq.
EVENT_FEED = Table(
    "event_feed",
    """feed_seq bigint, received_at timestamp_ntz, recipient_id bigint, campaign_id bigint,
    event_type string, event_time timestamp_ntz, ip_address string, user_agent string""",
    given=True,
)
RECIPIENT_IMPORTS = Table(
    "recipient_imports",
    """line_no bigint, email string, signup_date string, location string, timezone string,
    total_opens string, total_clicks string, total_purchases string, engagement_score string,
    last_contact_date string""",
    key=("line_no",),
    given=True,
)
CAMPAIGN_IMPORTS = Table(
    "campaign_imports",
    """line_no bigint, campaign_name string, subject string, body string, target_segment string,
    sent_date string, total_sent string, total_opens string, total_clicks string,
    conversion_rate string""",
    key=("line_no",),
    given=True,
)
# Events for imported campaigns; campaign_line references campaign_imports.line_no.
RESPONSE_IMPORTS = Table(
    "response_imports",
    "campaign_line bigint, recipient_id bigint, event_type string, event_time string",
    given=True,
)
SEGMENT_MOVES = Table(
    "segment_moves",
    "move_no bigint, recipient_id bigint, segment_no int",
    key=("move_no",),
    given=True,
)
CAMPAIGN_DRAFTS = Table(
    "campaign_drafts",
    "draft_id bigint, campaign_name string, subject string, body string, target_segment string",
    key=("draft_id",),
    given=True,
)
