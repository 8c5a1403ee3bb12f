"""Score document toxicity from abusive clauses, and fit the scoring model to labelled data.

The grammar in ``abuse_grammar`` is fixed. Training learns two things: additional words and stems
that are insults in this corpus, and the mapping from total clause weight to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    row_number,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from mailtide.llm.abuse_grammar import (
    WORD_PATTERN,
    ClauseScorer,
    Lexicon,
    normalise_text,
)
from mailtide.llm.batches import struct_array, make_text_udf
from mailtide.llm.cluster import stage
from mailtide.llm.rows import apply_preserving_columns, seeded_uniform, expand_struct
from mailtide.sources.scratch import staging_scope

ABUSE_FEATURE_SCHEMA = "abusive_clauses int, abuse_weight double, abuse_density double"
# Added to the token count when computing density (weight per 100 tokens). Without smoothing, a
# weak match in a very short text would produce a high density.
SMOOTHING_TOKENS = 50

STEM_LENGTHS = range(3, 11)
STEM_MARKER = "-"
# Candidate term thresholds: the minimum fraction of occurrences in toxic documents, the minimum
# log-likelihood ratio against the base rate, and the number of top candidates to broadcast.
MIN_PRECISION = 0.55
MIN_STRENGTH = 8.0
MAX_TERMS = 50_000
# Each toxic document contributes terms for only this many of its highest-scoring words. This keeps
# rare words that merely co-occur with insults out of the lexicon.
CANDIDATES_PER_TEXT = 2
# Strength of the L2 regularisation towards the default coefficients.
PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients for the intercept, ln(1 + weight) and ln(1 + density).

    The default model needs no training. It flags a single insult or threat directed at the reader,
    or a few untargeted insults close together.
    """

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, ...] = (-4.0, 3.0, 1.2)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``abusive_clauses``, ``abuse_weight`` and ``abuse_density``.

    The score depends only on the row's full text. Texts with no matching clause, including null
    and empty texts, get the model's minimum score.
    """
    bias, weight_coef, density_coef = model.coefficients
    logit = (
        bias
        + weight_coef * log1p("abuse_weight")
        + density_coef * log1p("abuse_density")
    )
    return _add_abuse_features(docs, model.lexicon).withColumn(
        "toxicity", 1 / (1 + exp(-logit))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns unchanged."""

    def filter_non_toxic(df: DataFrame) -> DataFrame:
        return score_toxicity(df, model).filter(col("toxicity") < threshold)

    return apply_preserving_columns(filter_non_toxic, docs, "text")


def fit_toxicity(
    docs: DataFrame, labels_df: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit a model to ``labels_df``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses at most ``max_labelled`` labelled ids, sampled by hash. Null ids and labels are
    ignored, an id or text with conflicting labels is treated as toxic, and identical texts are
    deduplicated. Returns the default model unless both classes are present.
    """
    with staging_scope():
        sample_df = stage(_sample_labelled_texts(docs, labels_df, max_labelled))
        if sample_df.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        lexicon = _learn_lexicon(sample_df)
        features = [
            F.round(log1p(name), 2) for name in ("abuse_weight", "abuse_density")
        ]
        grouped_rows = (
            _add_abuse_features(sample_df, lexicon)
            .groupBy(*features, "toxic")
            .count()
            .collect()
        )
    return ToxicityModel(
        lexicon, _fit_logistic_regression(np.array(grouped_rows, float))
    )


class _AbuseFeatureExtractor:
    """Compute abuse features for a batch of texts, initialising the scorer lazily on the executor."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon

    @cached_property
    def _scorer(self) -> ClauseScorer:
        return ClauseScorer(self._lexicon)

    def __call__(self, texts: pa.Array) -> pa.Array:
        clause_weights, token_counts = zip(*map(self._scorer.weigh, texts.to_pylist()))
        total_weights = np.array(list(map(math.fsum, clause_weights)))
        return struct_array(
            abusive_clauses=np.array(list(map(len, clause_weights)), np.int32),
            abuse_weight=total_weights,
            abuse_density=100
            * total_weights
            / (np.array(token_counts) + SMOOTHING_TOKENS),
        )


def _add_abuse_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    return expand_struct(
        docs,
        make_text_udf(
            docs.sparkSession, _AbuseFeatureExtractor(lexicon), ABUSE_FEATURE_SCHEMA
        )("text"),
    )


def _sample_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, max_ids: int
) -> DataFrame:
    labels_df = labels_df.select("doc_id", "toxic").dropna()
    sample_key = seeded_uniform(0, "doc_id")
    # Downsample first to keep the top-k step small, however many partitions the labels have.
    downsampled_df = labels_df.filter(
        sample_key < 2 * max_ids / max(labels_df.count(), 1)
    )
    doc_labels_df = downsampled_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    return (
        docs.select("doc_id", "text")
        .join(
            broadcast(doc_labels_df.orderBy(sample_key, "doc_id").limit(max_ids)),
            "doc_id",
        )
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = [
        list(dict.fromkeys(WORD_PATTERN.findall(normalise_text(text))))
        for text in texts.to_pylist()
    ]
    return pa.array(words, pa.list_(pa.string()))


def _expand_to_terms(word: Column) -> Column:
    """Return an array of the word and its shorter prefixes, each prefix ending in ``STEM_MARKER``."""
    stems = [
        when(
            F.length(word) > length,
            concat(substring(word, 1, length), lit(STEM_MARKER)),
        )
        for length in STEM_LENGTHS
    ]
    return array_compact(array(word, *stems))


def _learn_lexicon(sample_df: DataFrame) -> Lexicon:
    words_udf = make_text_udf(sample_df.sparkSession, _distinct_words, "array<string>")
    texts = stage(
        sample_df.select(
            xxhash64("text").alias("id"), "toxic", words_udf("text").alias("words")
        )
    )
    occurrences_df = texts.select("id", "toxic", explode("words").alias("word"))
    candidates_df = stage(_score_candidate_terms(texts, occurrences_df))

    # Break ties in favour of the most specific term, which generalises least to unseen words.
    term = col("term")
    rank_key = struct(
        "strength", ~term.endswith(STEM_MARKER), F.length(term), "term", "weight"
    )
    rank_window = Window.partitionBy("id").orderBy(desc("claim"))
    top_terms_df = (
        occurrences_df.filter("toxic")
        .withColumn("term", explode(_expand_to_terms(col("word"))))
        .join(broadcast(candidates_df), "term")
        .groupBy("id", "word")
        .agg(F.max(rank_key).alias("claim"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= CANDIDATES_PER_TEXT)
        .select("claim.term", "claim.weight")
        .distinct()
    )
    weights = dict(sorted(top_terms_df.collect()))
    return Lexicon(
        words={
            term: weight
            for term, weight in weights.items()
            if not term.endswith(STEM_MARKER)
        },
        stems={
            term[:-1]: weight
            for term, weight in weights.items()
            if term.endswith(STEM_MARKER)
        },
    )


def _score_candidate_terms(texts: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return the ``strength`` and ``weight`` of terms strongly overrepresented in toxic texts."""
    word_counts = dict(texts.groupBy("toxic").agg(F.sum(size("words"))).collect())
    base_rate = (word_counts[True] + 1) / (word_counts[True] + word_counts[False] + 2)
    toxic_count = col("toxic")
    total_count = col("total")

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / total_count / expected_rate)
        ).otherwise(0.0)

    return (
        occurrences_df.groupBy("word")
        .agg(count_if("toxic").alias("toxic"), F.count("*").alias("total"))
        .withColumn("term", explode(_expand_to_terms(col("word"))))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .filter(toxic_count > total_count * max(MIN_PRECISION, base_rate))
        .select(
            "term",
            (
                log_likelihood_ratio(toxic_count, base_rate)
                + log_likelihood_ratio(total_count - toxic_count, 1 - base_rate)
            ).alias("strength"),
            F.pow(toxic_count / (total_count + 1), 2).alias("weight"),
        )
        .filter(col("strength") >= MIN_STRENGTH)
        .orderBy(desc("strength"), "term")
        .limit(MAX_TERMS)
    )


def _fit_logistic_regression(
    grouped_rows: np.ndarray, num_iterations: int = 100
) -> tuple[float, ...]:
    """Fit a logistic regression to rows of (features..., label, count) using damped Newton steps.

    Feature coefficients are clipped at 0, so more abuse never lowers a score.
    """
    features = np.column_stack([np.ones(len(grouped_rows)), grouped_rows[:, :-2]])
    labels = grouped_rows[:, -2]
    counts = grouped_rows[:, -1]
    prior = np.array(ToxicityModel.coefficients)
    coefficients = prior.copy()
    for _ in range(num_iterations):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (counts * (predicted - labels)) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(np.round(coefficients, 6).tolist())
