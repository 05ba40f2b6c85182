"""Tests for behavior shared by all row-wise operators that append columns."""

import pytest
from pyspark.sql.functions import lit

from martworks.llm import language, licenses, main_text, pieces, url_filter
from martworks.llm.jobs import SITE_RULES, load_piece_model
from martworks.operators.combine import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.plans import get_physical_plan

LANGUAGES = language.LanguageModel({"en": "some words"})
OPERATORS = {
    "urls": lambda df: url_filter.classify_urls(df, SITE_RULES, column="body"),
    "pieces": lambda df: pieces.encode(df, load_piece_model(), "body"),
    "language": lambda df: language.identify_language(df, LANGUAGES, "body"),
    "licenses": lambda df: licenses.scan_licenses(df, column="body"),
    "main text": lambda df: main_text.extract_main_text(df, column="body"),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_edge_cases_duplicates_column_collisions_and_empty_input(
    spark, operator
):
    texts_df = create_literal_df(spark, zip(EDGE_CASE_TEXTS), "body string")
    # These bytes are intentionally invalid UTF-8.
    texts_df = texts_df.union(spark.sql("SELECT string(X'61FF62')"))
    baseline_df = operator(texts_df)
    assert "Exchange" not in get_physical_plan(baseline_df)

    extra_columns = dict.fromkeys(
        [*map(str.upper, baseline_df.columns[1:]), "odd.`name"], lit("mine")
    )
    collision_df = operator(texts_df.union(texts_df).withColumns(extra_columns))
    assert collision_df.columns == ["body", "odd.`name", *baseline_df.columns[1:]]
    assert (
        collision_df.select(baseline_df.columns[1:]).collect()
        == 2 * baseline_df.drop("body").collect()
    )

    empty_df = operator(texts_df.limit(0))
    assert empty_df.isEmpty() and empty_df.dtypes == baseline_df.dtypes


def test_filter_on_added_column_does_not_reevaluate_udf(spark):
    scanned_df = OPERATORS["licenses"](
        create_literal_df(spark, [("text",)], "body string")
    )
    assert (
        get_physical_plan(scanned_df.filter("score > 0")).count("ArrowEvalPython") == 1
    )
