import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from larder.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, tokenizer_path
from tests.support import make_df, get_physical_plan, collect_tuples


def assert_counts_match_tokenizer(spark, vocabulary, texts):
    min_score = min(vocabulary.scores.values())
    reserved_pieces = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved_pieces, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    expected = [
        (i, len(text or ""), len(tokenizer.encode(text or "").ids))
        for i, text in enumerate(texts)
    ]
    assert (
        collect_tuples(count_tokens(documents(spark, enumerate(texts)), vocabulary))
        == expected
    )


def test_counts_match_reference_tokenizer(spark):
    rng = random.Random(1)
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path("piece_bpe_32k.model")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "  two  spaces ",
        "▁mark▁",
        *(generate_prose(rng, 200) for _ in range(30)),
    ]
    assert vocabulary.byte_fallback
    assert_counts_match_tokenizer(spark, vocabulary, texts)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("step", [1.0, 0.1])
def test_ties_and_unknown_characters_match_reference_tokenizer(
    spark, byte_fallback, step
):
    rng = random.Random(2)
    pieces = sorted(
        {"".join(rng.choices("aabbcé▁", k=rng.randint(1, 4))) for _ in range(150)}
        - {"é", "c"}
    )
    vocabulary = UnigramVocabulary(
        {piece: -step * rng.randint(1, 4) for piece in pieces}, byte_fallback
    )
    texts = [
        "".join(rng.choices("aaabbbcé漢 ", k=rng.randint(1, 40))) for _ in range(2_000)
    ]
    assert_counts_match_tokenizer(spark, vocabulary, texts)


def test_tie_break_prefers_longer_last_piece_over_fewest_tokens(spark):
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    docs = documents(spark, [(1, "abc"), (1, "abc"), (None, None)])
    assert collect_tuples(count_tokens(docs, UnigramVocabulary(scores))) == [
        (None, 0, 0),
        (1, 3, 3),
        (1, 3, 3),
    ]


def test_count_tokens_handles_empty_input_and_does_not_shuffle(spark):
    counts = count_tokens(
        make_df(spark, "doc_id long, text string", []), UnigramVocabulary({"a": 0.0})
    )
    assert counts.isEmpty() and "Exchange" not in get_physical_plan(counts)
