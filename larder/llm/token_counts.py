"""Count unigram tokenizer tokens without materializing them.

A unigram tokenizer segments each word into the vocabulary pieces with the highest total score. The
Viterbi pass here tracks only that score and the piece count, so no backtracking is needed.
The behaviour matches the ``tokenizers`` library's ``Unigram`` model with the ``Metaspace`` pre-tokenizer:

* Each space starts a word and is replaced by ``▁``. The marker is prepended to a text that lacks it.
* Scores are summed left to right in double precision. Ties go to the longer final piece.
* An out-of-vocabulary character can match as unknown, scoring 10 below the minimum score. With byte
  fallback it counts as one token per UTF-8 byte; otherwise, consecutive unknowns merge into one token.
"""

import heapq
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from operator import itemgetter
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from larder.llm.arrays import TokenizedTexts
from larder.llm.documents import text_udf

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """The vocabulary pieces that can match text, with their scores."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> Self:
        """Load a SentencePiece vocabulary, excluding special and byte pieces. No normalisation is applied."""
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and ``n_tokens`` per document. Both counts are 0 for empty or null text."""
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    count_udf = text_udf(
        _TokenCounter(dict(vocabulary.scores), vocabulary.byte_fallback).count_texts,
        "long",
    )
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_chars.alias("n_chars"), count_udf("text").alias("n_tokens")
    )


class _TokenCounter:
    """Executor-side token counter. Each task builds its own Aho-Corasick automaton and LRU word cache."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def count_texts(self, texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(texts, WORD_START, " ")
        words = TokenizedTexts.from_lists(pc.split_pattern(normalized, " "))
        token_counts = np.fromiter(
            map(self._cached_count, words.vocabulary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        # Splitting yields a spurious empty word for empty text or a leading space, so subtract its tokens.
        has_extra_word = np.asarray(
            pc.or_(pc.equal(normalized, ""), pc.starts_with(normalized, " "))
        )
        return pa.array(
            words.mapped(token_counts).sums() - has_extra_word * self._cached_count("")
        )

    @cached_property
    def _cached_count(self) -> Callable[[str], int]:
        return lru_cache(_WORD_CACHE_SIZE)(self._count_word)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    def _count_word(self, raw_word: str) -> int:
        word = WORD_START + raw_word
        # Matches are ordered by end position, then longest first, so a strict comparison breaks ties correctly.
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = heapq.merge(
                matches, self._unknown_matches(word), key=itemgetter(0)
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            start = end - length
            if (total_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end] = total_score
                counts[end] = counts[start] + (n_tokens or not ends_with_unknown[start])
                ends_with_unknown[end] = not n_tokens
        return counts[-1]

    def _unknown_matches(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return matches for out-of-vocabulary characters. A token count of 0 means consecutive unknowns merge."""
        return [
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for index, character in enumerate(word)
            if character not in self._alphabet
        ]
