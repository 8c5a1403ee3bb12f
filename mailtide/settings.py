"""All parameters that affect job results, and their defaults."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import datetime
from fractions import Fraction
from typing import Any, TypeVar

# Input features of the response models, in feature vector order.
FEATURES = (
    "hour_of_day",
    "day_of_week",
    "subject_length",
    "body_length",
    "has_links",
    "has_images",
    "previous_opens",
    "previous_clicks",
    "days_since_last_contact",
    "user_engagement_score",
    "timezone_offset",
)

Section = TypeVar("Section")


def _require(condition: bool, error_message: str) -> None:
    if not condition:
        raise ValueError(error_message)


@dataclass(frozen=True)
class Training:
    """Training settings for the open and click models.

    ``bins`` is the number of bins each feature is discretized into when finding tree splits.
    """

    features: tuple[str, ...] = FEATURES
    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    bins: int = 32
    test_fraction: float = 0.2
    min_rows: int = 100
    seed: int = 42

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        unknown_features = [name for name in self.features if name not in FEATURES]
        _require(
            not unknown_features,
            f"Unknown features {unknown_features}; choose from {list(FEATURES)}",
        )
        _require(len(self.features) > 0, "At least one feature is needed")
        _require(
            len(set(self.features)) == len(self.features), "A feature is listed twice"
        )
        _require(0 < self.test_fraction < 1, "test_fraction must lie between 0 and 1")
        _require(self.trees >= 1, "trees must be at least 1")
        _require(0 <= self.depth <= 30, "depth must lie between 0 and 30")
        _require(self.bins >= 2, "bins must be at least 2")
        _require(
            0 < self.learning_rate <= 1, "learning_rate must be above 0 and at most 1"
        )


@dataclass(frozen=True)
class Clustering:
    """Settings for clustering recipients into segments.

    ``starts`` is the number of initializations. Each run converges once the sum of its squared
    centroid shifts is at most ``tolerance``.
    """

    segments: int = 4
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.segments >= 2, "segments must be at least 2")
        _require(self.starts >= 1, "starts must be at least 1")


@dataclass(frozen=True)
class SendPolicy:
    """Candidate send hours, the weights that rank them, and probability thresholds for sending."""

    hours: tuple[int, ...] = tuple(range(24))
    open_weight: float = 0.7
    click_weight: float = 0.3
    min_open: float = 0.1
    min_click: float = 0.02

    def __post_init__(self) -> None:
        _require(len(self.hours) > 0, "At least one send hour is needed")
        _require(
            set(self.hours) <= set(range(24)), "Send hours must lie between 0 and 23"
        )
        _require(len(set(self.hours)) == len(self.hours), "A send hour is listed twice")

    @property
    def whole_weights(self) -> tuple[int, int]:
        """The open and click weights scaled to integers, for exact comparison of counts."""
        weights = [
            Fraction(str(weight)) for weight in (self.open_weight, self.click_weight)
        ]
        scale = math.lcm(*(weight.denominator for weight in weights))
        return int(weights[0] * scale), int(weights[1] * scale)


@dataclass(frozen=True)
class Streaming:
    """Settings for streaming file ingestion.

    Without ``poll_seconds`` a stream processes the available files and stops; with it, the stream
    polls for new files at that interval.
    """

    files_per_batch: int = 1000
    poll_seconds: float | None = None


@dataclass(frozen=True)
class Retraining:
    """Backfill settings for the daily cycle: how many days' models share training passes."""

    days_at_once: int = 8

    def __post_init__(self) -> None:
        _require(self.days_at_once >= 1, "days_at_once must be at least 1")


@dataclass(frozen=True)
class Message:
    """A message to score or send. Without ``target_segment``, it targets all recipients."""

    campaign_name: str | None = None
    subject: str | None = None
    body: str | None = None
    target_segment: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level job settings.

    ``as_of`` is the reference time for the whole run, in the same time zone as the tables. No job
    reads the wall clock, so runs are reproducible. ``store_dir`` is where changes persist between
    runs; without it, each run writes to its own private directory. If ``draft_ids`` is set, the
    sending jobs process only those drafts and leave the others pending.
    """

    as_of: datetime = datetime(2024, 1, 31)
    store_dir: str | None = None
    latest_campaigns: int = 10
    top_hours: int = 5
    response_hours: int = 72
    draft_ids: tuple[int, ...] = ()
    message: Message = Message()
    training: Training = Training()
    retraining: Retraining = Retraining()
    clustering: Clustering = Clustering()
    policy: SendPolicy = SendPolicy()
    streaming: Streaming = Streaming()

    def __post_init__(self) -> None:
        _require(
            self.as_of.tzinfo is None,
            "as_of is on the tables' clock and takes no time zone",
        )


DEFAULTS = Settings()


def apply_overrides(section: Section, overrides: Mapping[str, Any]) -> Section:
    """Return a copy of the settings, or of one section, with ``overrides`` from JSON applied.

    Unknown keys raise ``ValueError``, so a typo cannot silently leave a default in place.
    """
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(section)})
    _require(
        not unknown_keys, f"Unknown settings {unknown_keys} in {type(section).__name__}"
    )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current):
            value = apply_overrides(current, value)
        elif isinstance(current, datetime):
            value = datetime.fromisoformat(value)
        elif isinstance(current, tuple):
            value = tuple(value)
        changes[name] = value
    return replace(section, **changes)


def compute_digest(*values: Any) -> str:
    """Return a short, deterministic hash of settings and other plain values."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]
