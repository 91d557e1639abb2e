import math
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.packing import assemble_sequences, pack_best_fit, pack_sequences
from larder.llm.token_ids import ID_TYPE, tokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, tokenizer_path
from tests.support import make_df, sort_rows, collect_tuples


def check_and_count_sequences(packed, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J̌",
        "́",
        "̸",
        "IT'S",
        "'ll",
        " aİ. ",
        " \u0958, ",
    ]
    fragments += [*"aBÉΣİ7.,!#'<= \n \x1c"]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                *fuzz_texts,
                generate_prose(rng, 900),
            ]
        ),
        (None, "No id"),
        (3, "one"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        pieces = np.split(ids, range(64, len(ids), 64))
        expected += [
            (doc_id, index, 64 * index, len(piece), piece.tobytes())
            for index, piece in enumerate(pieces)
        ]
    assert collect_tuples(
        tokenize(documents(spark, rows), tokenizer_path(name), 1, 64)
    ) == sort_rows(expected)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit([6, 7, 3, 4, 10, 1], 10) == (
        [0, 1, 1, 0, 4, 5],
        [0, 0, 7, 6, 0, 0],
    )


@pytest.mark.parametrize("group_items", [100_000, 50])
def test_packing_preserves_rows_and_is_near_optimal(spark, group_items):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, i]), min(200, math.ceil(rng.lognormvariate(3, 1))), "x", 0)
        for i in range(3_000)
    ]
    packed = pack_sequences(
        make_df(spark, "doc_id long, length int, bin string, offset int", rows),
        200,
        group_items=group_items,
    )
    assert collect_tuples(packed, "doc_id", "length", "bin") == sort_rows(
        row[:3] for row in rows
    )
    assert (
        check_and_count_sequences(packed, 200)
        <= 1.02 * sum(row[1] for row in rows) / 200
    )


def test_packing_terminates_when_no_pieces_fit_together(spark):
    assert (
        check_and_count_sequences(
            pack_sequences(
                make_df(spark, "length long", [(6,)] * 200), 10, group_items=20
            ),
            10,
        )
        == 200
    )


@pytest.mark.parametrize("length", [None, -1, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 0 to 10"):
        pack_sequences(make_df(spark, "length long", [(3,), (length,)]), 10)


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    rows = [(1, 1, b"aaaa"), (2, 2, b"bbbbcccc")]
    (sequence,) = assemble_sequences(
        pack_sequences(make_df(spark, "doc_id long, length long, ids binary", rows), 3)
    ).collect()
    assert sequence.ids == b"bbbbccccaaaa" and [
        piece.doc_id for piece in sequence.pieces
    ] == [2, 1]


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(
        tokenize(documents(spark, []), tokenizer_path("word_bpe_49k.json"), 1, 64), 64
    ).isEmpty()
