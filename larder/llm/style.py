"""Text style features that are independent of language and topic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import RaggedArray, TokenizedTexts, split_lines

# Patterns that classify a word by its shape: the word with each run of letters replaced by "a".
_WORD_SHAPE_PATTERNS = {
    "with_digits": r"\pN",
    "without_letters": r"^[^a]*$",
    "with_symbols": r"""[^a\pN.,;:!?'"’()-]""",
    "with_marks_in_a_row": r"[^a\pN]{2}",
    "before_full_stop": r"[.。]$",
    "before_comma": r"[,;:]$",
    "before_outcry": r"[!?]$",
}
STYLE_FEATURES = (
    *_WORD_SHAPE_PATTERNS,
    "upper_case",
    "capitalised",
    "lower_case",
    "short",
    "long",
    "line_starts",
    "said_once",
    "same_as_next",
    "in_repeated_phrases",
    "length",
)


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STYLE_FEATURES` per text, with values in [0, 1].

    Every feature except ``length`` is the square root of a count normalised by the text's word count.
    """
    lines, line_offsets = split_lines(texts)
    line_words = TokenizedTexts.of(lines)
    words = line_words.regrouped(line_offsets)
    vocabulary = line_words.vocabulary
    shapes = pc.replace_substring_regex(
        vocabulary, r"[\pL\pM]+", "a"
    ).dictionary_encode()
    n_chars = pc.utf8_length(vocabulary).to_numpy()
    shape_masks = {
        name: pc.match_substring_regex(shapes.dictionary, pattern)
        for name, pattern in _WORD_SHAPE_PATTERNS.items()
    }
    word_masks = {
        name: mask.take(shapes.indices) for name, mask in shape_masks.items()
    } | {
        "upper_case": pc.utf8_is_upper(vocabulary),
        "capitalised": pc.utf8_is_title(vocabulary),
        "lower_case": pc.utf8_is_lower(vocabulary),
        "short": n_chars <= 3,
        "long": n_chars >= 20,
    }
    word_hashes = words.local_hashes()
    ngrams = word_hashes.windows(4)
    counts = {name: words.mapped(mask).sums() for name, mask in word_masks.items()} | {
        "line_starts": RaggedArray(line_words.lengths > 0, line_offsets).sums(),
        "said_once": word_hashes.with_values(word_hashes.occurrences() == 1).sums(),
        "same_as_next": word_hashes.windows(2, np.equal).sums(),
        "in_repeated_phrases": ngrams.with_values(ngrams.occurrences() > 1).sums(),
    }
    features = {
        name: np.sqrt(count / np.maximum(word_hashes.lengths, 1))
        for name, count in counts.items()
    }
    features["length"] = np.minimum(np.log2(1 + word_hashes.lengths) / 12, 1)
    return np.column_stack([features[name] for name in STYLE_FEATURES]).astype(
        np.float32
    )
