"""Jobs that run each operator on a full table of a data directory, with standard parameters.

The directory holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
Some jobs return digests in place of a corpus-sized output, so that two runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, sha2

from mailtide.llm.batches import lengths_to_offsets, struct_array
from mailtide.llm.chat import format_conversations, text_to_parts
from mailtide.llm.exact_dedup import find_exact_duplicates
from mailtide.llm.licences import scan_licences
from mailtide.llm.mixing import mix_sources
from mailtide.llm.near_dedup import cluster_near_duplicates
from mailtide.llm.quality import fit_quality, score_quality
from mailtide.llm.substring_dedup import remove_repeated_passages
from mailtide.llm.tokenization import Tokenizer, load_tokenizer, make_round_trip_udf
from mailtide.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from mailtide.llm.vector_search import quantise, top_inner_products

NUM_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold, the fifth of ids excluded from training."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model using the data directory's labels, excluding the holdout fold."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return fit_toxicity(docs_df, labels_df.filter(~is_held_out()))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as part of a 50-word passage in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs_df = _read_texts(spark, data_dir)
    return score_toxicity(docs_df, train_toxicity_model(docs_df, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "abusive_clauses",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its document count."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on heuristics, without labelled data."""
    docs_df = _read_texts(spark, data_dir)
    return score_quality(docs_df, fit_quality(docs_df)).select(
        "doc_id", col("quality").alias("score"), (col("quality") >= 0.5).alias("kept")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 50,
    scale: int = 256,
    k: int = 5,
) -> DataFrame:
    """Find the top-k quantised embeddings by inner product for every ``query_every``-th id."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding"), scale).alias("embedding")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and flag the document to keep."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one text with turn markers, along with its loss spans."""
    return format_conversations(
        text_to_parts(read_table(spark, data_dir, "conversations"))
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = make_round_trip_udf(spark, load_default_tokenizer(tokenizer_dir))("text")
    digest_udf = arrow_udf(
        _compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return (
        _read_texts(spark, data_dir)
        .select("doc_id", digest_udf(encoded).alias("digests"))
        .select("doc_id", "digests.*")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document declares and their highest restriction level."""
    return scan_licences(_read_texts(spark, data_dir)).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hash token ids as little-endian unsigned 32-bit integers, and decoded texts as UTF-8."""
    for batch in batches:
        token_ids, texts = batch.field("token_ids"), batch.field("decoded").cast(
            pa.binary()
        )
        counts = token_ids.value_lengths().to_numpy().astype(np.int64)
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        ids_by_text = (
            flat_ids[start:end] for start, end in pairwise(lengths_to_offsets(counts))
        )
        yield struct_array(
            n_tokens=counts,
            ids_sha256=pa.array(
                [hashlib.sha256(data).hexdigest() for data in ids_by_text]
            ),
            decoded_sha256=pa.array(
                [hashlib.sha256(data).hexdigest() for data in texts.tolist()]
            ),
        )
