"""Send-time prediction, segmentation and reporting for email campaigns, built on PySpark."""

from mailtide.settings import (
    Clustering,
    Message,
    Retraining,
    SendPolicy,
    Settings,
    Streaming,
    Training,
)

__all__ = [
    "Clustering",
    "Message",
    "Retraining",
    "SendPolicy",
    "Settings",
    "Streaming",
    "Training",
]
