"""Finding benchmark text in training documents, by winnowing.

Both sides hash every run of ``gram`` words and keep, as its fingerprint, the least hash in each
sliding window. Equal windows choose the same run, so every shared window shows up in a join of
the fingerprints. Each hit is then checked and extended word by word, which makes the result
exact. Only built-in expressions are used.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.documents import (
    ROW_KEY,
    covered_length,
    join_by_row_key,
    merge_spans,
    row_key,
    spans_or_empty,
)
from larder.operators.skew import Lookup
from larder.sources.scratch import materialize, temporary_scratch

# Any ASCII character but a letter or digit ends a word.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# The lower bits of a hash give way to its position, so that one number says where a minimum lies.
_POSITION_MASK = (1 << 31) - 1
# Texts are winnowed in blocks of this many windows, so that no row after that grows with its text.
_BLOCK_WINDOWS = 256


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``).

    A shorter item counts where it occurs whole, and one without words never does. Words are runs
    of ASCII letters, digits and any non-ASCII characters, with A to Z in lower case.

    Returns ``doc_id``, ``n_words``, the ``spans`` of hit words, their total ``n_hit`` and the
    sorted ``item_ids``. An item with a null id hits words but is not listed.
    """
    with temporary_scratch(docs.sparkSession) as keep:
        matches = materialize(_find_matching_spans(docs, benchmark, window, gram))
        items = matches.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        findings = keep(merge_spans(matches).join(items, ROW_KEY))
    n_words = F.size(_normalized_words()).cast("long").alias("n_words")
    return (
        Lookup.of(findings)
        .join_to(docs.select("doc_id", n_words, *row_key()), ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            covered_length(spans_or_empty()).alias("n_hit"),
            spans_or_empty().alias("spans"),
            F.coalesce(
                "item_ids", F.array().cast(findings.schema["item_ids"].dataType)
            ).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`find_contamination` hits no word."""
    with temporary_scratch(docs.sparkSession) as keep:
        contaminated = keep(
            _find_matching_spans(docs, benchmark, window, gram)
            .select(*ROW_KEY)
            .distinct()
        )
    return join_by_row_key(docs, Lookup.of(contaminated), "anti").select("row.*")


def _find_matching_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Stretches of words, from ``start`` up to ``end``, that cover each occurrence of a window of ``item_id``."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be from 1 to window")
    reach = window - gram

    # An item shorter than the window is winnowed with a window of one gram, and documents once more to match.
    items = benchmark.select("item_id", _normalized_words().alias("words")).where(
        F.size("words") > 0
    )
    needed = F.least(F.size("words"), F.lit(window))
    width = F.when(needed == window, window).otherwise(F.least(needed, F.lit(gram)))
    item_prints = _winnow(
        items.withColumns({"needed": needed, "width": width}),
        ["item_id", "needed"],
        gram,
        reach,
    )
    tests = Lookup.of(
        item_prints.drop("position").distinct(), widths=F.collect_set("width")
    )
    widths = F.array(*map(F.lit, tests.measured["widths"] or [window]))
    texts = docs.select(*row_key(), _normalized_words().alias("words")).withColumn(
        "width", F.explode(widths)
    )

    # The bare fingerprints are far smaller than their contexts, so they rule out most of the corpus first.
    prints = Lookup.of(tests.rows.select("fingerprint").distinct())
    hits = materialize(
        prints.join_to(
            _winnow(texts, ROW_KEY, gram, reach).drop("width"), ["fingerprint"]
        )
    )
    item_side = tests.select(
        "fingerprint", "item_id", "needed", F.col("context").alias("item_context")
    )
    pairs = item_side.join_to(hits, ["fingerprint"]).where(
        F.col("context.gram") == F.col("item_context.gram")
    )
    start = F.col("position") - _context_match_length("before")
    end = F.col("position") + F.size("context.gram") + _context_match_length("after")
    extended = pairs.select(
        *ROW_KEY, "item_id", "needed", start.alias("start"), end.alias("end")
    )
    return extended.where(F.col("end") - F.col("start") >= F.col("needed")).drop(
        "needed"
    )


def _normalized_words() -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    spaced = F.translate(
        F.coalesce("text", F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        replacements,
    )
    return F.array_remove(F.split(spaced, " "), "")


def _split_overlapping_blocks(words: Column, window: int) -> Column:
    """Stretches of ``words`` with their ``offset``. They overlap so that each window lies whole in one."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size(words) - window, F.lit(0)), F.lit(_BLOCK_WINDOWS)
    )

    def block(offset: Column) -> Column:
        return F.struct(
            offset.alias("offset"),
            F.slice(words, offset + 1, _BLOCK_WINDOWS + window - 1).alias("words"),
        )

    return F.transform(offsets, block)


def _winnow(
    texts: DataFrame, carried: Sequence[str], gram: int, reach: int
) -> DataFrame:
    """The grams that are the least in some ``width`` words in a row: ``fingerprint``, ``position`` and ``context``.

    The context holds the ``gram`` and, nearest first, up to ``reach`` words ``before`` and
    ``after`` it. No window that chose the gram reaches further.
    """
    words, width, start, place = map(F.col, ("words", "width", "start", "place"))
    length = F.least(width, F.lit(gram))

    ranks = F.col("hashes")
    for step in range(1, gram):
        later = F.slice("hashes", step + 1, F.size(words))
        ranks = F.zip_with(
            ranks, later, lambda so_far, word: F.shiftleft(so_far, 1).bitwiseXOR(word)
        )

    def least_from(first: Column) -> Column:
        places = (first + step for step in range(reach + 1))
        ranked = (
            F.get("ranks", at).bitwiseAND(~_POSITION_MASK).bitwiseOR(at)
            for at in places
        )
        return F.least(F.lit(None), *ranked).bitwiseAND(_POSITION_MASK).cast("int")

    has_choice = width > gram
    chosen = (
        texts.select(
            *carried, width, F.inline(_split_overlapping_blocks(words, gram + reach))
        )
        .where(F.size(words) >= width)
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("ranks", ranks)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size(words) - width)))
        .where(
            F.when(
                has_choice & (start > 0), least_from(start) != least_from(start - 1)
            ).otherwise(True)
        )
        .withColumn("place", F.when(has_choice, least_from(start)).otherwise(start))
    )
    n_before = F.least(place, F.lit(reach))
    chosen_gram = F.slice(words, place + 1, length)
    context = F.struct(
        F.reverse(F.slice(words, place + 1 - n_before, n_before)).alias("before"),
        chosen_gram.alias("gram"),
        F.slice(words, place + 1 + length, F.lit(reach)).alias("after"),
    )
    fingerprint = F.xxhash64(width, chosen_gram)
    position = F.col("offset") + place
    return chosen.select(
        *carried,
        width,
        fingerprint.alias("fingerprint"),
        position.alias("position"),
        context.alias("context")
    )


def _context_match_length(side: str) -> Column:
    """For how many words on one side of the gram the document and the item agree."""
    equal = F.zip_with(
        F.col("context")[side],
        F.col("item_context")[side],
        lambda a, b: a.eqNullSafe(b),
    )
    return (F.array_position(F.array_append(equal, False), False) - 1).cast("int")
