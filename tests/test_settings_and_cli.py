"""Tests for settings and the command-line interface."""

import json
from datetime import datetime

import pytest

from mailtide import cli
from mailtide.settings import DEFAULTS, SendPolicy, apply_overrides
from tests.support import collect_sorted_tuples


def test_overrides_preserve_other_defaults():
    overrides = {"as_of": "2024-02-01T06:00", "training": {"features": ["hour_of_day"]}}
    settings = apply_overrides(DEFAULTS, overrides)
    assert settings.as_of == datetime(2024, 2, 1, 6)
    assert settings.training.features == ("hour_of_day",)
    assert (settings.training.trees, settings.policy) == (100, DEFAULTS.policy)


@pytest.mark.parametrize(
    ("values", "problem"),
    [
        ({"training": {"features": ["shoe_size"]}}, "Unknown features"),
        ({"training": {"features": []}}, "At least one feature"),
        ({"training": {"test_fraction": 1}}, "test_fraction"),
        ({"policy": {"min_opens": 0.2}}, "Unknown settings"),
        ({"policy": {"hours": [24]}}, "between 0 and 23"),
        ({"clustering": {"starts": 0}}, "at least 1"),
        ({"as_of": "2024-02-01T06:00+01:00"}, "no time zone"),
    ],
)
def test_invalid_settings_are_rejected(values, problem):
    with pytest.raises(ValueError, match=problem):
        apply_overrides(DEFAULTS, values)


def test_integer_weights_preserve_ratio():
    assert SendPolicy().whole_weights == (7, 3)
    assert SendPolicy(open_weight=0.25, click_weight=0.1).whole_weights == (5, 2)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "run_campaign_cycle" in help_text and all(
        name in help_text for name in cli.discover_jobs()
    )


def test_cli_runs_job_with_settings_file_and_writes_output(
    spark, small_tables, tmp_path
):
    settings_path, output_dir, store_dir = (
        tmp_path / name for name in ("settings.json", "result", "store")
    )
    settings_path.write_text(json.dumps({"latest_campaigns": 2}))
    options = [
        f"--settings={settings_path}",
        f"--output={output_dir}",
        f"--store-dir={store_dir}",
    ]
    cli.main(["analyze_campaign_performance", small_tables, "--as-of=now", *options])
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir)).select("place")
    ) == [(1,), (2,)]

    series_dir = tmp_path / "series"
    options = [
        "--table=open_rate_by_date",
        f"--output={series_dir}",
        f"--store-dir={store_dir}",
    ]
    cli.main(["read_table", small_tables, *options])
    assert spark.read.parquet(str(series_dir)).count() == 2
