import os
import random
from dataclasses import replace
from functools import cache, partial
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clickwake.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces
from clickwake.llm.tables import PIECE_MODEL, load_table, load_piece_vocabulary
from tests.llm import corpora
from tests.llm.corpora import documents, make_prose
from tests.support import to_multiset, frame, get_physical_plan

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  gaps ",
    "a\n\tb\r\n",
    "▁mark▁",
    "<s><0x41></s>",
    "\0😀𓀀 中文 é",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def make_small_vocabulary(scores):
    pieces = {
        piece: (256 + n, score) for n, (piece, score) in enumerate(scores.items())
    }
    surfaces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in scores
    ]
    return PieceVocabulary(pieces, surfaces, list(range(256)), adds_space=False)


def best_segmentation_score(pieces, text):
    @cache
    def best_suffix_score(start):
        ends = [
            end for end in range(start + 1, len(text) + 1) if text[start:end] in pieces
        ]
        return max(
            (pieces[text[start:end]][1] + best_suffix_score(end) for end in ends),
            default=0,
        )

    return best_suffix_score(0)


def reference_bpe_merge(scores, text):
    symbols = list(text)
    while True:
        pairs = {
            pos: a + b
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        }
        if not pairs:
            return symbols
        best_pos = max(pairs, key=lambda pos: scores[pairs[pos]])
        symbols[best_pos : best_pos + 2] = [pairs[best_pos]]


def test_segmentation_is_optimal_without_merge_rules(vocabulary):
    encode = replace(vocabulary, follows_merges=False).encoder()
    scores = dict(vocabulary.pieces.values())
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(
            rng.choices(["the", "in", "a", "tion", "ü", " ", " ", "s", "."], k=20)
        )
        actual_score = sum(scores[piece_id] for piece_id in encode(text))
        assert actual_score == pytest.approx(
            best_segmentation_score(vocabulary.pieces, f" {text}")
        )


def test_handles_ties_cross_word_pieces_and_byte_fallback():
    scores = {"a": -1.0, "b": -1.0, "ab": -2.0, " ": -1.0, "b a": -0.5, "xy": -3.0}
    vocabulary = make_small_vocabulary(scores)

    def tokenize(text):
        return [
            vocabulary.surfaces[piece_id] for piece_id in vocabulary.encoder()(text)
        ]

    assert tokenize("ab") == [b"ab"]
    assert tokenize("ab ab") == [b"a", b"b a", b"b"]
    assert tokenize("xxyéa") == [b"x", b"xy", b"\xc3", b"\xa9", b"a"]


@settings(deadline=None, database=None)
@given(text=st.text())
def test_sentencepiece_decodes_token_ids_to_original_text(encode, model, text):
    assert model.decode(encode(text).tolist()) == text


def test_encoding_matches_sentencepiece_for_common_words(encode, model):
    text = "The weather in the mountains was cold, and we stayed home."
    assert encode(text).tolist() == model.encode(text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    text=st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    | st.text(" aeinst.=\n")
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(encode, model, text):
    assert encode(text).tolist() == model.encode(text)


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", " a", "-", "\n"])
def test_encoding_matches_sentencepiece_for_repeated_substrings(encode, model, unit):
    texts = [f"{unit * count}{suffix}" for count in range(70) for suffix in ("", "x")]
    assert [encode(text).tolist() for text in texts] == model.encode(texts)


@settings(deadline=None, database=None, max_examples=500)
@given(
    ranks=st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-5, 0), min_size=4
    ),
    text=st.text("ab", min_size=8),
)
def test_encoding_matches_reference_bpe_with_tied_and_unreachable_pieces(ranks, text):
    vocabulary = replace(make_small_vocabulary(ranks | {"a": -9}), follows_merges=True)
    actual_pieces = [
        vocabulary.surfaces[piece_id].decode()
        for piece_id in vocabulary.encoder()(text)
    ]
    assert actual_pieces == reference_bpe_merge(ranks, text)


def test_encoding_matches_sentencepiece_for_sample_corpus(
    spark, sample_dir, vocabulary, model
):
    encoded_rows = encode_pieces(
        load_table(spark, sample_dir, "documents"), vocabulary
    ).collect()
    assert [row.token_ids for row in encoded_rows] == model.encode(
        [row.text for row in encoded_rows]
    )


def test_round_trip_is_lossless_and_avoids_shuffle(spark, vocabulary):
    texts = [None, *EDGE_CASE_TEXTS, make_prose(0, 50_000), "ab" * 100_000]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows), vocabulary), vocabulary
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert to_multiset(decoded_df.select("doc_id", "decoded_text")) == to_multiset(rows)
    assert to_multiset(
        decoded_df.where("doc_id < 2").select("n_tokens")
    ) == to_multiset([(None,), (0,)])


def test_round_trip_uses_one_python_worker_per_task(spark, vocabulary):
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, ["one"]), vocabulary), vocabulary
    )
    assert get_physical_plan(decoded_df).count("EvalPython") == 1


def test_decodes_external_and_invalid_token_ids(spark, vocabulary, model):
    id_sequences = [
        model.encode(text, add_bos=True, add_eos=True) for text in EDGE_CASE_TEXTS
    ]
    cases = [(token_ids, model.decode(token_ids)) for token_ids in id_sequences]
    cases += [
        ([None, -1, 32_000, 10**6, vocabulary.byte_ids[0xFF]], "�" * 5),
        (None, None),
    ]
    tokens_df = frame(
        spark, "token_ids array<int>", [(token_ids,) for token_ids, _ in cases]
    )
    assert to_multiset(decode_pieces(tokens_df, vocabulary)) == to_multiset(cases)


def test_preserves_extra_columns_and_handles_empty_input(spark, vocabulary):
    docs_df = documents(spark, ["one", None])
    operator = partial(encode_pieces, vocabulary=vocabulary)
    corpora.assert_passes_columns_through(
        lambda df: decode_pieces(operator(df), vocabulary), docs_df
    )
    corpora.assert_handles_empty_input(operator, docs_df)
