import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from mailtide.llm import jobs
from mailtide.llm.label_model import fit_label_model
from mailtide.llm.labellers import LABELLERS
from mailtide.llm.quality import fit_quality, score_quality
from tests.llm.support import make_documents, generate_prose
from tests.support import collect_records, collect_sorted_tuples


def spoilt(number):
    """Generate deliberately corrupted test text, using one of four corruption patterns."""
    words = generate_prose(number, 80).split()
    variants = (
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(20)),
    )
    return variants[number // 5 % 4]


def make_corpus(doc_ids):
    return [(n, spoilt(n) if n % 5 == 0 else generate_prose(n, 80)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_corpus(range(600)) + [(None, None), (1000, ""), (1000, "")]
    return fit_quality(make_documents(spark, rows), training_rows=400)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert label_model.good_share == pytest.approx(0.7, abs=0.015)
    is_good = true_labels.ravel() > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.03
    )


def test_scorer_generalises_to_unseen_texts(spark, model):
    scored_df = score_quality(
        make_documents(spark, make_corpus(range(600, 800))), model
    )
    rejected_df = scored_df.filter("quality < 0.5").select("doc_id")
    assert collect_sorted_tuples(rejected_df) == [(n,) for n in range(600, 800, 5)]
    assert model.accuracies.keys() == LABELLERS.keys()


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    text_with_corrupted_suffix = (
        f"{generate_prose(1, 1000)} {' '.join(map(spoilt, range(5, 4000, 20)))}"
    )
    rows = [
        (1, None),
        (2, " "),
        (3, text_with_corrupted_suffix),
        (None, generate_prose(1, 50_000)),
    ]
    rows += [(4, generate_prose(2, 80))] * 2
    docs = make_documents(spark, rows).withColumns(
        {"quality": lit("x"), "features": lit("mine")}
    )
    scores = collect_sorted_tuples(
        score_quality(docs, model).select("doc_id", "quality", "features")
    )
    assert [score > 0.5 for _, score, _ in scores] == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert scores[1][1:] == scores[2][1:] == (0, "mine") and scores[4] == scores[5]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [generate_prose(n, 80) for n in range(20)]]
)
def test_handles_empty_or_single_class_corpus(spark, texts):
    docs = make_documents(spark, texts)
    scored_rows = collect_records(score_quality(docs, fit_quality(docs)))
    assert [row["quality"] > 0.5 for row in scored_rows] == list(map(bool, texts))


def test_job_agrees_with_held_out_labels(spark, sample_tables):
    labels = jobs.read_table(spark, sample_tables, "labels")
    scored_df = jobs.quality_scores(spark, sample_tables).join(labels, "doc_id")
    retention_by_label = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.97 and retention_by_label[0] < 0.15
