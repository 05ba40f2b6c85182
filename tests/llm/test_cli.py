import pytest

import corpus_pipeline
from martworks.llm import cli, jobs
from tests.compare import assert_same_rows


def written(spark, job: str, source_dir: str, output_dir):
    output_path = str(output_dir / "result")
    args = cli.make_parser().parse_args(
        [job, "--sources", source_dir, "--output", output_path]
    )
    cli.dispatch(spark, args)
    return spark.read.parquet(output_path)


def test_writes_all_conversations_and_fails_if_output_exists(
    spark, sample_dir, tmp_path
):
    windows_df = written(spark, "chat_windows", sample_dir, tmp_path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        written(spark, "chat_windows", sample_dir, tmp_path)
    conversations_df = jobs.read_table(spark, sample_dir, "conversations").select(
        "conv_id"
    )
    assert_same_rows(
        windows_df.filter("window_no = 1").select("conv_id"),
        conversations_df.distinct(),
    )


def test_identical_texts_share_fingerprint_group(spark, sample_dir, tmp_path):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    rows = (
        written(spark, "fingerprint_groups", sample_dir, tmp_path)
        .join(docs_df, "doc_id")
        .collect()
    )
    group_by_text = {row.text: row.component_id for row in rows}
    assert len(group_by_text) < len(rows) == docs_df.count()
    assert all(
        group_by_text[row.text] == row.component_id for row in rows if row.n_signatures
    )


def test_help_lists_all_jobs():
    help_text = cli.make_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_single_job_parser_does_not_require_job_name():
    argv = [
        "--sources",
        "in",
        "--output",
        "out",
        "--conf",
        "spark.sql.shuffle.partitions=9",
    ]
    args = cli.make_parser(corpus_pipeline.run).parse_args(argv)
    assert args.job is corpus_pipeline.run
    assert args.conf == [("spark.sql.shuffle.partitions", "9")]
