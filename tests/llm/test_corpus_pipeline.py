import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from mailtide.llm.cluster import stage
from tests.llm.support import generate_prose
from tests.support import make_dataframe, collect_records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def unlabelled_folder(spark, tmp_path):
    make_dataframe(spark, "doc_id bigint, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_transforms_rows_and_preserves_schema(spark, unlabelled_folder):
    clean_rows = [(n, generate_prose(n, 100), "en", f"s{n % 2}", 0) for n in range(40)]
    edge_case_rows = [
        (None, generate_prose(99, 30_000), None, None, None),
        (50, None, None, "s0", None),
    ]
    # The insult is synthetic test data.
    toxic_row = (60, "You total idiot. " + generate_prose(60, 100), "en", "s0", 0)
    whitespace_variant = (61, clean_rows[1][1].replace(" ", "\n"), "en", "s0", 0)
    duplicates = [clean_rows[0], whitespace_variant, (62, "", "en", "s1", 0)]
    near_duplicate = (63, clean_rows[2][1] + " More.", "en", "s1", 0)
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [*clean_rows, *edge_case_rows, toxic_row, *duplicates, near_duplicate],
    ).withColumns(
        dict.fromkeys(
            ("toxicity", "kept", "copy", "shuffle_key", "carried"), lit("mine")
        )
    )
    input_dtypes, results = docs.dtypes, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, unlabelled_folder))
        results[name] = collect_records(docs)

    ids = {
        name: sorted(str(row["doc_id"]) for row in rows)
        for name, rows in results.items()
    }
    retained_ids = [str(row[0]) for row in clean_rows + edge_case_rows]
    assert ids["toxicity"] == sorted([*retained_ids, "0", "61", "62", "63"])
    assert ids["exact_dedup"] == sorted([*retained_ids, "63"])
    assert ids["near_dedup"] == sorted(retained_ids)
    assert set(ids["source_mixing"]) < set(retained_ids)
    assert (
        ids["bpe_encoding"] == ids["source_mixing"] != sorted(set(ids["source_mixing"]))
    )
    assert all(
        row["round_trips"] and row["copy"] == "mine" for row in results["bpe_encoding"]
    )


def test_handles_empty_corpus(spark, unlabelled_folder):
    make_dataframe(spark, DOCUMENT_SCHEMA, []).write.parquet(
        f"{unlabelled_folder}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, unlabelled_folder)
    assert collect_records(result) == [] and "token_ids" in result.columns
