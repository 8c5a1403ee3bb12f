"""Corpus pipeline from raw documents to shuffled token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Each result
is checkpointed to Parquet and read back, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from mailtide.llm import jobs
from mailtide.llm.cluster import stage
from mailtide.llm.exact_dedup import drop_exact_duplicates
from mailtide.llm.mixing import mix_sources
from mailtide.llm.near_dedup import drop_near_duplicates
from mailtide.llm.rows import apply_preserving_columns, expand_struct
from mailtide.llm.tokenization import make_round_trip_udf
from mailtide.llm.toxicity import drop_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch with rebalanced sources. Upsampled documents keep their id."""
    return apply_preserving_columns(mix_sources, docs, "doc_id", "text", "source")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, adding a token count and a round-trip check."""
    encoded_df = expand_struct(
        docs, make_round_trip_udf(spark, jobs.load_default_tokenizer())("text")
    )
    validation_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(validation_columns).drop("text", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
