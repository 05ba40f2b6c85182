import functools
import os
import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm import pieces, viterbi
from martworks.llm.automaton import NO_PATTERN, AhoCorasickAutomaton
from martworks.llm.jobs import PIECE_MODEL_FILE, load_piece_model
from martworks.llm.piece_model import NORMAL, UNKNOWN, UNUSED, USER_DEFINED, PieceModel
from martworks.llm.pieces import PieceCodec
from martworks.operators.combine import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_prose

thorough_settings = settings(max_examples=400, deadline=None, database=None)
ANY_TEXT = st.text(st.characters(codec="utf-8", exclude_characters="▁"))
# Synthetic unigram vocabulary.
UNIGRAMS = {
    "▁": -2.1,
    "a": -3.3,
    "b": -3.7,
    "ab": -4.9,
    "▁a": -4.2,
    "bab": -6.05,
    "b▁a": -5.13,
}

# Synthetic user-defined pieces. One is a prefix of another, and one is very long.
SPECIAL_TOKENS = ("<turn>", "<turn>user", "⸨", "<" + "x" * 60 + ">")


@functools.cache
def both_encoders(path: str) -> tuple[PieceCodec, sentencepiece.SentencePieceProcessor]:
    return PieceCodec(PieceModel.load(path)), sentencepiece.SentencePieceProcessor(
        model_file=path
    )


@pytest.fixture(scope="module")
def bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def write_model_file(directory, entries, model_bytes: bytes = b"") -> str:
    """Write ``model_bytes`` plus protobuf-encoded (text, score, type) entries and return the path."""
    for text, score, piece_type in entries:
        text_bytes = text.encode()
        piece = struct.pack(
            f"<BB{len(text_bytes)}sBfBB",
            10,
            len(text_bytes),
            text_bytes,
            21,
            score,
            24,
            piece_type,
        )
        model_bytes += bytes([10, len(piece)]) + piece
    (directory / "made_up.model").write_bytes(model_bytes)
    return str(directory / "made_up.model")


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory) -> str:
    entries = [
        ("<unk>", 0, UNKNOWN),
        *((text, score, NORMAL) for text, score in UNIGRAMS.items()),
    ]
    return write_model_file(tmp_path_factory.mktemp("unigram"), entries)


@thorough_settings
@given(
    st.lists(st.text("ab", min_size=1, max_size=4), unique=True),
    st.text("abc", max_size=12),
)
def test_output_links_list_all_patterns_ending_at_each_position(patterns, text):
    automaton = AhoCorasickAutomaton({pattern: i for i, pattern in enumerate(patterns)})
    state = 0
    for end, character in enumerate(text, 1):
        state = automaton.step(state, character)
        matches, pattern_id = [], automaton.longest[state]
        while pattern_id != NO_PATTERN:
            matches.append(patterns[pattern_id])
            pattern_id = automaton.output_link[pattern_id]
        assert matches == sorted(
            filter(text[:end].endswith, patterns), key=len, reverse=True
        )


@thorough_settings
@given(st.lists(ANY_TEXT | st.text("etainrs -=\n")))
def test_bpe_token_ids_match_sentencepiece(bpe_path, texts):
    codec, reference = both_encoders(bpe_path)
    encoded = codec.encode(texts)
    assert [ids.tolist() for ids in encoded] == list(map(reference.encode, texts))
    assert list(map(codec.decode, encoded)) == texts


@thorough_settings
@given(st.text("aab c", max_size=14))
def test_unigram_segmentation_likelihood_matches_sentencepiece(unigram_path, text):
    codec, reference = both_encoders(unigram_path)
    actual = codec.encode([text])[0].tolist()
    expected = reference.encode(text)
    assert sorted(actual) == sorted(expected)
    assert codec.decode(actual) == reference.decode(expected)


@pytest.fixture(scope="module", params=["bpe_path", "unigram_path"])
def marked_path(request, tmp_path_factory) -> str:
    base_model_bytes = Path(request.getfixturevalue(request.param)).read_bytes()
    entries = [(token, 0, USER_DEFINED) for token in SPECIAL_TOKENS]
    return write_model_file(
        tmp_path_factory.mktemp("marked"), entries, base_model_bytes
    )


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*SPECIAL_TOKENS, "<tu", ">", "a", " ", "語"])).map(
            "".join
        )
    )
)
def test_user_defined_pieces_are_not_split_and_match_sentencepiece(marked_path, texts):
    codec, reference = both_encoders(marked_path)
    encoded = codec.encode(texts)
    expected = list(map(reference.encode, texts))
    assert [ids.tolist() for ids in encoded] == expected
    assert list(map(codec.decode, encoded)) == list(map(reference.decode, expected))


def test_unused_pieces_are_skipped_for_unigram_and_rejected_for_bpe(
    tmp_path, bpe_path, unigram_path
):
    unused = [("▁abab", -0.1, UNUSED)]
    codec, reference = both_encoders(
        write_model_file(tmp_path, unused, Path(unigram_path).read_bytes())
    )
    assert codec.encode(["abab"])[0].tolist() == reference.encode("abab")
    with pytest.raises(ValueError, match="unused pieces"):
        PieceModel.load(write_model_file(tmp_path, unused, Path(bpe_path).read_bytes()))


@pytest.mark.parametrize("setting", [("LONGEST_BATCHED_WORD", 0), ("CACHE_SLOTS", 7)])
def test_unbatched_search_or_small_cache_does_not_change_token_ids(
    bpe_path, monkeypatch, setting
):
    _, reference = both_encoders(bpe_path)
    monkeypatch.setattr(viterbi, *setting)
    text = generate_prose(1, 300) + " " * 70 + "=" * 70 + "\0語"
    assert PieceCodec(PieceModel.load(bpe_path)).encode([text])[
        0
    ].tolist() == reference.encode(text)


def test_edge_case_texts_round_trip_exactly(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " two  spaces ",
        "a ▁mark",
        "<s></s><unk><0x41>",
        generate_prose(2, 50, "ru"),
    ]
    model = load_piece_model()
    encoded_df = pieces.encode(documents(spark, texts), model)
    rows = sorted(pieces.decode(encoded_df.drop("text"), model).collect())
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_edge_case_token_ids_decode_as_documented(spark):
    token_id_lists = [None, [], [1, 264, 2], [264, None], [264, 10**6], [258]]
    df = create_literal_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = column(pieces.decode(df, load_piece_model()), "text")
    assert decoded == ["", "", "a", "a ⁇ ", "a ⁇ ", "\N{REPLACEMENT CHARACTER}"]
