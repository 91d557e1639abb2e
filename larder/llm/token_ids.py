"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterable
from functools import cached_property
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.arrays import TokenizedTexts, lengths_to_offsets
from larder.llm.documents import text_udf

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 1_000
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
# Detects tokenizers whose encoding of a word depends on whitespace, case or trailing punctuation.
_PROBE_TEXT = " Plain words,  MIXED Case.\tIt's 1,024!\n\nCafé (naïve)?; x# y$ z% a& b* c: end\r\n\x0b\x0c"


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Encode each document with a ``tokenizers`` file, append ``eos_id`` and split every ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids``
    as bytes of :data:`ID_TYPE`. Empty or null text yields the single token ``eos_id``. The
    tokenizer file only needs to exist on the driver.
    """
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    chunk_bytes = max_length * ID_TYPE.itemsize

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        encoded_docs = (ids + eos_bytes for ids in encoder.encode(texts))
        chunks = [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in encoded_docs
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    chunks_df = docs.select(
        "doc_id", text_udf(encode_and_chunk, "array<binary>")("text").alias("pieces")
    )
    return chunks_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class _Encoder:
    """Executor-side text encoder.

    An uncased tokenizer that drops whitespace and splits off punctuation encodes words independently
    of context, so each distinct word is encoded once and cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        return self._by_word(texts) if self._works_by_word else self._by_text(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [
                _PROBE_TEXT,
                *(
                    f"{token} {token.upper()}. {token.lower()}"
                    for token in added_tokens
                ),
            ]
        )
        return self._by_word(probes) == self._by_text(probes)

    def _by_text(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts)
        cache = self._known
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        segments = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(filterfalse(cache.__contains__, distinct_segments))
        ids_per_segment = pa.array(
            list(map(cache.get, distinct_segments)), pa.binary()
        ).take(segments.indices)
        ids_per_word = _concat_binary(
            ids_per_segment, np.arange(0, len(ids_per_segment) + 1, 2)
        )
        return _concat_binary(
            ids_per_word.take(words.numbers.values), words.numbers.offsets
        ).to_pylist()

    def _learn(self, new_words: Iterable[str]) -> None:
        for words in batched(new_words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
            word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
            offsets = (
                np.searchsorted(
                    [end for _, end in encoding.offsets], word_starts, side="right"
                )
                * ID_TYPE.itemsize
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            self._known.update(
                zip(
                    words, (ids[start:end] for start, end in pairwise(offsets.tolist()))
                )
            )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into stem and punctuation (``Word,`` to ``word`` and ``,``). Non-alphabetic words stay whole."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    # Some letters from İ on normalise to a letter and a combining mark, which merges with trailing punctuation.
    can_split = pc.and_(
        pc.utf8_is_alpha(stems), pc.less(pc.utf8_slice_codeunits(stems, -1), "İ")
    )
    lowercased = pc.if_else(
        pc.and_(can_split, pc.string_is_ascii(stems)), pc.ascii_lower(words), words
    )
    n_bytes, n_stem_bytes = (
        pc.binary_length(part).to_numpy()
        for part in (words, pc.if_else(can_split, stems, words))
    )
    offsets = lengths_to_offsets(
        np.column_stack([n_stem_bytes, n_bytes - n_stem_bytes]).ravel()
    ).astype(np.int32)
    data_buffer = _concat_binary(
        lowercased.cast(pa.binary()), np.array([0, len(words)])
    )[0].as_buffer()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data_buffer
    )


def _concat_binary(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
