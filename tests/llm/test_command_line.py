from mailtide.llm import jobs
from mailtide.llm.__main__ import main


def test_cli_writes_job_output(spark, small_tables, tmp_path):
    main(["formatted_conversations", small_tables, "--output", str(tmp_path / "out")])
    (total_turns,) = (
        spark.read.parquet(str(tmp_path / "out")).groupBy().sum("n_turns").first()
    )
    assert total_turns == jobs.read_table(spark, small_tables, "conversations").count()
