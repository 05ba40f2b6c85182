import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.language import (
    BLOCK_BYTES,
    LanguageModel,
    identify_language,
    filter_identified_languages,
    train_language_model,
    normalize_text,
)
from martworks.operators.combine import create_literal_df
from tests.llm.corpus import SYLLABLES, column, documents, generate_prose

MODEL = LanguageModel(
    {language: generate_prose(0, 2000, language) for language in SYLLABLES}
)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("abé ", max_size=60), st.lists(st.text("abéz ", max_size=40), min_size=1)
)
def test_automaton_phrase_counts_match_naive_search(reference, texts):
    model = LanguageModel({"xx": f"a{reference}"})
    normalized_reference = normalize_text(f"a{reference}")
    texts = [normalize_text(text * 9) for text in texts]

    def count_phrases_blockwise(text: bytes) -> int:
        starts = range(0, len(text), BLOCK_BYTES)
        return sum(
            count_greedy_phrases(
                text[start : start + BLOCK_BYTES], normalized_reference
            )
            for start in starts
        )

    assert model.count_phrases(texts)[:, 0].tolist() == list(
        map(count_phrases_blockwise, texts)
    )


def test_identifies_held_out_texts_despite_duplicates_and_class_imbalance(spark):
    labelled = [
        (generate_prose(n, 60, language), language)
        for language in SYLLABLES
        for n in range(30)
    ]
    labelled += [("the the the", "en")] * 200 + [
        ("der ch", "tiny"),
        (None, "en"),
        ("12", "none"),
    ]
    labelled += [(generate_prose(99, 60), None)]
    train_df = create_literal_df(spark, labelled, "text string, lang string")
    model = train_language_model(train_df, texts_per_language=20)
    assert model.languages == ["de", "en", "ru", "tiny"]

    expected = list(SYLLABLES) * 20
    held_out = [
        generate_prose(500 + n, 6, language) for n, language in enumerate(expected)
    ]
    assert (
        column(identify_language(documents(spark, held_out), model), "lang_pred")
        == expected
    )
    retrained_model = train_language_model(
        train_df.repartition(3), texts_per_language=20
    )
    assert retrained_model.predict(held_out) == model.predict(held_out)
    with pytest.raises(ValueError, match="more than max_languages"):
        train_language_model(train_df, max_languages=3)


def test_prediction_uses_full_text_and_scores_mixed_languages_lower():
    mostly_german = f"{generate_prose(1, 5000)} {generate_prose(2, 15_000, 'de')}"
    (mixed_label, mixed_score, _), (_, monolingual_score, _) = MODEL.predict(
        [mostly_german, generate_prose(3, 50, "de")]
    )
    assert mixed_label == "de" and 0 < mixed_score < monolingual_score <= 1


def test_breaks_ties_by_language_name():
    assert LanguageModel({"b": "same", "a": "same"}).predict(["same"])[0][:2] == (
        "a",
        0.0,
    )


def test_only_texts_without_letters_are_undetermined(spark):
    texts = [None, "", "12 ²_!", "\U0001f600", "語", "q"]
    rows = sorted(identify_language(documents(spark, texts), MODEL).collect())
    assert [row.lang_pred == "und" for row in rows] == [True] * 4 + [False] * 2
    assert all(0 <= row.score <= 1 for row in rows)


def test_filter_keeps_known_languages_including_mixed_texts(spark):
    mixed_text = f"{generate_prose(4, 40)} {generate_prose(5, 40, 'de')}"
    docs_df = documents(
        spark,
        [
            generate_prose(6, 30, "ru"),
            mixed_text,
            "未知の言語の文章",
            "qxzj vkpq",
            "42",
            None,
        ],
    )
    assert column(filter_identified_languages(docs_df, MODEL), "doc_id") == [0, 1]

    empty_model = train_language_model(
        docs_df.selectExpr("text", "string(NULL) AS lang")
    )
    assert column(filter_identified_languages(docs_df, empty_model), "doc_id") == [
        0,
        1,
        2,
        3,
    ]
    assert set(column(identify_language(docs_df, empty_model), "lang_pred")) == {"und"}
