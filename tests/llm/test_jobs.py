"""Tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import (
    count,
    count_if,
    every,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
)

import corpus_pipeline
from martworks.llm import jobs, jobs_sql, pieces
from martworks.operators.combine import create_literal_df
from martworks.scratch import materialize
from martworks.sources.raw import source_path
from tests.compare import assert_same_rows
from tests.llm.corpus import replace_random_words, generate_prose

EXPECTED = {
    jobs.url_verdicts: jobs_sql.SITE_RULE_MATCHES,
    jobs.nearest_embeddings: jobs_sql.TOP_INNER_PRODUCTS,
    jobs.document_licenses: jobs_sql.BASE_LICENSE_MATCHES,
    jobs.near_duplicate_documents: jobs_sql.SHINGLE_COMPONENTS,
    jobs.source_mix: jobs_sql.SOURCE_SIZES,
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("job", EXPECTED)
def test_exact_columns_match_reference_sql(spark, larger_sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(source_path(larger_sample_dir, name)).create_view(
                name
            )
        expected = connection.sql(EXPECTED[job]).to_arrow_table()
    actual = job(spark, larger_sample_dir).select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_predicts_language_of_held_out_documents(spark, larger_sample_dir):
    predictions_df = jobs.document_languages(spark, larger_sample_dir).filter(
        "held_out"
    )
    labelled_df = predictions_df.join(
        jobs.read_table(spark, larger_sample_dir, "documents"), "doc_id"
    )
    n_total, n_correct = labelled_df.agg(
        count("*"), count_if(expr("lang = lang_pred"))
    ).first()
    assert n_total > 100 and n_correct >= 0.98 * n_total


def test_tokenization_round_trips_for_all_documents(spark, sample_dir):
    assert jobs.document_tokens(spark, sample_dir).agg(every("round_trips")).first()[0]


def test_page_texts_match_article_blocks(spark, sample_dir):
    article = regexp_extract("html", "(?s)</h1>(.*)</article>", 1)
    expected_text = regexp_replace(
        regexp_replace(article, r"\s+", " "), r"( ?<[^>]*> ?)+", "\n"
    )
    pages_df = jobs.read_table(spark, sample_dir, "pages").filter(
        ~article.contains("&")
    )
    rows = pages_df.select("page_id", expected_text.alias("wanted"))
    rows = rows.join(jobs.page_texts(spark, sample_dir), "page_id").collect()
    assert rows and all(
        row.text.partition("\n")[2] == row.wanted.strip() for row in rows
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    languages = ["en", "de"] * 20
    clean = [
        (n, generate_prose(n, 150, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(languages)
    ]
    clean += [
        (40, generate_prose(40, 150), None, None),
        (None, generate_prose(41, 60_000), "en", "s2"),
    ]
    duplicates = [
        clean[0],
        (50, clean[1][1], "de", "s0"),
        (51, replace_random_words(clean[2][1], 1, 0), "en", "s0"),
    ]
    rejected = [
        (60, None, "en", "s0"),
        (61, "", None, None),
        (62, "未知の言語", None, "s1"),
    ]
    docs_df = create_literal_df(spark, clean + duplicates + rejected, DOCUMENTS_SCHEMA)
    extra_columns = dict.fromkeys(
        ["score", "kept", "size", "row", "mean_match"], lit("own")
    )
    docs_df.withColumns(extra_columns).write.parquet(
        source_path(str(tmp_path), "documents")
    )

    outputs = [jobs.read_table(spark, str(tmp_path), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    input_df, identified_df, deduplicated_df, mixed_df, encoded_df = outputs
    assert (
        input_df.dtypes
        == identified_df.dtypes
        == deduplicated_df.dtypes
        == mixed_df.dtypes
    )
    assert_same_rows(identified_df.drop(*extra_columns), clean + duplicates)
    assert_same_rows(deduplicated_df.drop(*extra_columns), clean)
    sample_counts = Counter(mixed_df.collect())
    assert (
        set(sample_counts) <= set(deduplicated_df.collect())
        and max(sample_counts.values()) == 2
    )
    assert_same_rows(
        pieces.decode(encoded_df, jobs.load_piece_model()).select(mixed_df.columns),
        mixed_df,
    )
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), encoded_df)


def test_pipeline_returns_empty_output_for_empty_input(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        source_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
