"""Toxicity scoring tests. All abusive sentences are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

from mailtide.llm import jobs
from mailtide.llm.abuse_grammar import ClauseScorer
from mailtide.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from mailtide.llm.transducers import Arc, Transducer
from tests.llm.support import make_documents, generate_prose
from tests.support import make_dataframe, collect_records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
ABUSIVE_TEXTS = [
    "You are an idiot.",
    "You’re such a LOSER",
    "I will hurt you!",
    "Ich werde dich töten.",
    "It is not nice, but you are stupid.",
    'He said "hello". You moron.',
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "She said you are an idiot.",
    'The note read "Go away. You idiot." and was unsigned.',
    "I will never hurt you.",
    "We will kill the process.",
    "That was a stupid mistake. You can fix it.",
    "Stupidity is no word of the lexicon.",
]


def test_transducer_composition_multiplies_weights_and_union_adds_them():
    def make_transducer(transitions):
        return Transducer.explore(
            "ab", 0, lambda _, label: [Arc(o, 0, w) for o, w in transitions[label]]
        )

    first = make_transducer({"a": [("a", 2), ("b", 3)], "b": [("b", 5)]})
    second = make_transducer({"a": [("a", 7)], "b": [("b", 11)]})
    weighted_input = [("a", 1.0), ("b", 1.0)]
    assert (
        first.compose(second).total_weight(weighted_input, None)
        == (2 * 7 + 3 * 11) * 5 * 11
    )
    assert (
        first.union(second).total_weight(weighted_input, None) == (2 + 3) * 5 + 7 * 11
    )


def test_word_weight_depends_on_clause_context():
    def score(text):
        return sum(scorer.weigh(text)[0])

    scorer = ClauseScorer()
    clauses = ["not an idiot", "he said idiot", "an idiot", "total idiot", "you idiot"]
    assert sorted(clauses, key=score) == clauses and len(set(map(score, clauses))) == 5
    assert score("you. idiot") == score("idiot") == score("not. idiot")


def test_default_model_filters_without_labels(spark):
    filtered_df = drop_toxic(make_documents(spark, ABUSIVE_TEXTS + HARMLESS_TEXTS))
    assert [text for _, text in collect_sorted_tuples(filtered_df)] == HARMLESS_TEXTS


def test_learned_stems_detect_unseen_insults(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        insults = [f"zork{''.join(rng.choices('abcdefgh', k=4))}" for _ in range(3)]
        return " ".join(
            [generate_prose(doc_id, 60), *(insults if doc_id % 7 == 0 else [])]
        )

    docs = make_documents(spark, [make_text(doc_id) for doc_id in range(400)])
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(300)]
    labels += [(None, 1), (1, None), (2, 0), (9999, 1)]
    model = fit_toxicity(
        docs, make_dataframe(spark, LABELS_SCHEMA, labels), max_labelled=250
    )
    assert "zork" in model.lexicon.stems
    flagged_df = score_toxicity(docs, model).filter("toxicity >= 0.5").select("doc_id")
    assert collect_sorted_tuples(flagged_df) == [
        (doc_id,) for doc_id in range(0, 400, 7)
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    text_with_toxic_suffix = generate_prose(0, 100_000) + " You total idiot."
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, text_with_toxic_suffix),
        (4, "you jerk"),
        (4, "you jerk"),
    ]
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["toxicity", "carried"], lit("mine"))
    )
    scores = [
        row[1]
        for row in collect_sorted_tuples(
            score_toxicity(docs).select("doc_id", "toxicity")
        )
    ]
    assert 0 < scores[0] == scores[1] == scores[2] < 0.5 < min(scores[3:])
    assert scores[4] == scores[5]
    assert collect_sorted_tuples(drop_toxic(docs)) == collect_sorted_tuples(docs)[:3]


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a"], []), (["a", None], [(0, 1), (1, 1)])]
)
def test_falls_back_to_default_model_without_both_classes(spark, texts, labels):
    docs = make_documents(spark, texts)
    assert (
        fit_toxicity(docs, make_dataframe(spark, LABELS_SCHEMA, labels))
        == ToxicityModel()
    )
    assert len(collect_records(score_toxicity(docs))) == len(texts)


def test_job_is_accurate_on_held_out_labels(spark, sample_tables):
    labels = jobs.read_table(spark, sample_tables, "labels")
    scored_df = (
        jobs.toxicity_scores(spark, sample_tables)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    pairs = collect_sorted_tuples(scored_df.select("toxic", "predicted"))
    assert pairs.count((1, 1)) >= 0.8 * sum(toxic for toxic, _ in pairs) > 0
    assert pairs.count((0, 1)) <= 0.02 * len(pairs)
