"""Find license notices with an exact set-similarity join of text blocks and templates, using built-in Spark functions.

A block matches a template if it contains at least a given fraction of the template's distinct words. Words are sorted
by ascending document frequency, and the length, prefix and positional filters of PPJoin (Xiao et al., 2008) prune
pairs that cannot reach that overlap. The filters introduce no false negatives.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from gridpanel.storage.workspace import create_small_df, materialize

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{_SEPARATORS}]+"
CONTAINMENT_THRESHOLD = 0.8

_INDEX_SCHEMA = "token int, stride int, template int, label string, marker int, wanted array<int>, needed int, place int"
# Letters that lower() maps into or out of ASCII in some locale, and substitutes that it leaves unchanged.
_CASE_FOLD_OVERRIDES = {
    "\N{KELVIN SIGN}": "\ufffd",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "\ufffd",
    "I": "i",
}


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``notices`` for each row. Word positions are zero-based.

    A mention (``word``, ``label``) is an occurrence of one of the phrases. A notice (``first_word``, ``last_word``,
    ``label``, ``containment``) is a block that contains at least ``threshold`` of a template's distinct words. Blocks
    overlap by half, and any span up to 25% longer than the template fits entirely within one. A block is reported
    for every template it matches. The label is null if the template has a marker and the block lacks it.

    Null or empty text yields zero words and empty arrays, and long text is scanned in full. Duplicate rows and rows
    with null ids are preserved, empty input yields no rows, and extra columns are ignored.
    """
    if not templates or not phrases or not 0 < threshold <= 1:
        raise ValueError(
            "A scan needs templates, phrases and a threshold above 0 and up to 1."
        )
    vocabulary = sorted(
        {word for template in templates for word in split_words(template.text)}
    )
    search_words = sorted(
        {*vocabulary, *(word for phrase in phrases for word in split_words(phrase))}
    )
    words = F.col("words")
    known_words = F.col("known")
    tokenized_df = docs_df.select(
        "doc_id", _words(F.coalesce("text", F.lit("")), search_words).alias("words")
    )
    # Texts are read only once, before document frequencies are known, so these token ids follow alphabetical order.
    scanned_df = materialize(
        tokenized_df.withColumn(
            "known", F.array_intersect(words, F.lit(search_words))
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            F.sort_array(
                F.concat(
                    *(
                        _find_mentions(words, known_words, *phrase)
                        for phrase in phrases.items()
                    )
                )
            ).alias("mentions"),
            _encode_words(known_words, vocabulary).alias("distinct_tokens"),
            F.when(
                _can_match(known_words, templates, threshold),
                _encode_words(words, vocabulary),
            ).alias("tokens"),
        )
    )
    ranked_vocabulary = _sort_by_document_frequency(scanned_df, vocabulary)
    index = _prefix_index(templates, ranked_vocabulary, threshold)
    ranked_df = scanned_df.where("tokens IS NOT NULL").withColumn(
        "tokens", _remap_tokens("tokens", vocabulary, ranked_vocabulary)
    )
    blocks_df = _blocks(
        ranked_df, sorted({block_stride(template) for template in templates})
    )
    # The index is small enough to broadcast: it has at most one row per template word.
    matches_df = _containment_join(
        blocks_df,
        F.broadcast(create_small_df(docs_df.sparkSession, index, _INDEX_SCHEMA)),
    )
    notice = F.struct("first_word", "last_word", "label", "containment")
    notices_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_set(notice)).alias("notices")
    )
    return scanned_df.join(notices_df, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def split_words(text: str) -> list[str]:
    """Tokenize a template or phrase using the same rules as for documents."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def block_stride(template: LicenseTemplate) -> int:
    """Return the power-of-two stride between the blocks compared with a template. Each block is two strides long."""
    return 2 ** math.ceil(math.log2(1.25 * len(split_words(template.text))))


def min_overlap(template: LicenseTemplate, threshold: float) -> int:
    """Return the minimum number of distinct template words that a matching block must contain."""
    return math.ceil(Fraction(str(threshold)) * len(set(split_words(template.text))))


def _words(text: Column, search_words: list[str]) -> Column:
    """Tokenize text for comparison with ``search_words``. Matching is case-insensitive for ASCII letters only."""
    if all(word.isascii() for word in search_words):
        # lower() is faster but also folds non-ASCII letters, which is harmless as long as those words stay non-ASCII.
        for letter, substitute in _CASE_FOLD_OVERRIDES.items():
            text = F.replace(text, F.lit(letter), F.lit(substitute))
        lowercased = F.lower(text)
    else:
        lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Splitting on separators is much faster than extracting the words between them.
    return F.array_remove(F.split(lowercased, f"[{_SEPARATORS}]+"), "")


def _can_match(
    known_words: Column, templates: Sequence[LicenseTemplate], threshold: float
) -> Column:
    """Check whether a document meets the minimum overlap for any template. If not, none of its blocks can match."""

    def build_requirement(template: LicenseTemplate) -> Column:
        template_words = F.lit(sorted(set(split_words(template.text))))
        return F.struct(
            template_words.alias("wanted"),
            F.lit(min_overlap(template, threshold)).alias("needed"),
        )

    def meets_requirement(req: Column) -> Column:
        return (F.size(known_words) >= req.needed) & (
            F.size(F.array_intersect(known_words, req.wanted)) >= req.needed
        )

    return F.exists(F.array(*map(build_requirement, templates)), meets_requirement)


def _sort_by_document_frequency(
    scanned_df: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort template words by ascending document frequency. Other words never add to an overlap, so need no rank."""
    counts = dict(
        scanned_df.select(F.explode("distinct_tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    doc_frequency = {
        word: counts.get(token, 0) for token, word in enumerate(vocabulary, 1)
    }
    return sorted(vocabulary, key=lambda word: (doc_frequency[word], word))


def _prefix_index(
    templates: Sequence[LicenseTemplate], vocabulary: list[str], threshold: float
) -> list[tuple]:
    """Build one index row per token in each template's prefix (its rarest tokens). Any match contains at least one."""
    word_to_token = {word: token for token, word in enumerate(vocabulary, 1)}
    index = []
    for template_id, template in enumerate(templates):
        tokens = sorted({word_to_token[word] for word in split_words(template.text)})
        required_overlap = min_overlap(template, threshold)
        marker = word_to_token[template.marker] if template.marker else None
        fields = (
            block_stride(template),
            template_id,
            template.label,
            marker,
            tokens,
            required_overlap,
        )
        index += [
            (token, *fields, position)
            for position, token in enumerate(
                tokens[: len(tokens) - required_overlap + 1]
            )
        ]
    return index


def _encode_words(words: Column, vocabulary: list[str]) -> Column:
    """Encode each word as its one-based vocabulary index, or 0 if it is out of vocabulary."""

    def encode_word(word: Column) -> Column:
        return F.when(
            word.isin(vocabulary), F.array_position(F.lit(vocabulary), word).cast("int")
        ).otherwise(0)

    return F.transform(words, encode_word)


def _remap_tokens(
    tokens_col: str, vocabulary: list[str], reordered_vocabulary: list[str]
) -> Column:
    """Map token ids in ``vocabulary`` to the ids of the same words in ``reordered_vocabulary``."""
    word_to_token = {word: token for token, word in enumerate(reordered_vocabulary, 1)}
    token_lookup = F.lit([0, *(word_to_token[word] for word in vocabulary)])
    return F.transform(tokens_col, lambda token: token_lookup[token])


def _find_mentions(
    words: Column, known_words: Column, phrase: str, label: str
) -> Column:
    phrase_words = split_words(phrase)

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (
                F.get(words, start + offset) == word
                for offset, word in enumerate(phrase_words)
            ),
        )

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
    mentions = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )
    return F.when(
        reduce(and_, (F.array_contains(known_words, word) for word in phrase_words)),
        mentions,
    ).otherwise(F.array())


def _blocks(scanned_df: DataFrame, strides: list[int]) -> DataFrame:
    """Explode documents into one row per block, with the block's distinct tokens in ``held``, rarest first."""

    def build_blocks_for_stride(stride: int) -> Column:
        def build_block(start: Column) -> Column:
            block_tokens = F.sort_array(
                F.array_distinct(
                    F.array_remove(F.slice("tokens", start + 1, 2 * stride), 0)
                )
            )
            return F.struct(
                F.lit(stride).alias("stride"),
                start.cast("long").alias("first_word"),
                (F.least(start + 2 * stride, "n_words") - 1).alias("last_word"),
                block_tokens.alias("held"),
            )

        last_start = F.greatest(F.size("tokens") - stride - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start, F.lit(stride)), build_block)

    return scanned_df.select(
        "row", F.inline(F.concat(*map(build_blocks_for_stride, strides)))
    )


def _containment_join(blocks_df: DataFrame, index: DataFrame) -> DataFrame:
    """Return matching block-template pairs. Candidates are joined only on tokens in the template's prefix."""
    probes_df = blocks_df.select("*", F.posexplode("held").alias("position", "token"))
    length_filter = F.size("held") >= F.col("needed")
    # Evaluate each pair at its rarest shared token, where the shorter remaining suffix bounds the overlap.
    max_overlap = F.least(
        F.size("held") - F.col("position"), F.size("wanted") - F.col("place")
    )
    is_first_shared = ~F.arrays_overlap(
        F.slice("held", 1, F.col("position")), F.slice("wanted", 1, F.col("place"))
    )
    positional_filter = (max_overlap >= F.col("needed")) & is_first_shared
    candidates_df = probes_df.join(index, ["token", "stride"]).where(
        length_filter & positional_filter
    )
    overlap = F.size(F.array_intersect("held", "wanted"))
    marker_satisfied = F.col("marker").isNull() | F.array_contains(
        "held", F.col("marker")
    )
    verified_df = candidates_df.where(overlap >= F.col("needed"))
    return verified_df.withColumns(
        {
            "containment": overlap / F.size("wanted"),
            "label": F.when(marker_satisfied, F.col("label")),
        }
    )
