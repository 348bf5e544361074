"""Test that jobs run from the CLI and return the same rows when Spark recomputes partitions."""

import pytest

from drawhouse.llm import cli
from tests.support import losing_shuffle_output, collect_sorted_rows


def test_cli_runs_job_by_name_and_writes_output(spark, sample_dir, tmp_path):
    cli.main(arguments=["formatted_chats", sample_dir, str(tmp_path / "chats")])
    texts = collect_sorted_rows(spark.read.parquet(str(tmp_path / "chats")), "text")
    assert texts and all(text.endswith("<|im_end|>") for (text,) in texts)


@pytest.mark.parametrize(
    "name",
    [
        "warc_round_trip",
        "simhash_near_dedup",
        "line_dedup",
        "best_fit_packing",
        "exact_dedup",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, request, name
):
    expected = collect_sorted_rows(cli.JOBS[name](spark, sample_dir))
    request.getfixturevalue("as_if_large")
    with losing_shuffle_output(spark):
        assert collect_sorted_rows(cli.JOBS[name](spark, sample_dir)) == expected
