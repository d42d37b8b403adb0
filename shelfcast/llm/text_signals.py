"""Inputs to the text quality classifier: heuristic labeling function votes and hashed features."""

from __future__ import annotations

import unicodedata
from functools import cache
from math import inf
from typing import NamedTuple

import numpy as np

from shelfcast.llm.strings import StringBuffer, build_alphabet, ranges, mix64

GOOD, ABSTAIN, BAD = 1, 0, -1


class LabelingFunction(NamedTuple):
    """Votes ``GOOD`` if a metric is within ``usual``, ``BAD`` if it is outside ``possible``, and abstains otherwise.

    It also abstains on texts with fewer than ``min_words`` words and, if ``needs_spaces`` is set, on syllabic or
    unspaced scripts.
    """

    measure: str
    usual: tuple[float, float]
    possible: tuple[float, float]
    min_words: int = 1
    needs_spaces: bool = True


# Expected ranges for natural prose, based on the filters of Raffel et al. (2020) and Rae et al. (2021).
LABELING_FUNCTIONS = (
    LabelingFunction("letter_share", (0.9, 1), (0.8, 1), min_words=10),
    LabelingFunction("symbol_share", (0, 0.01), (0, 0.05), needs_spaces=False),
    LabelingFunction(
        "digit_share", (0, 0.05), (0, 0.3), min_words=10, needs_spaces=False
    ),
    LabelingFunction("capital_share", (0, 0.15), (0, 0.6)),
    LabelingFunction("plain_word_share", (0.95, 1), (0.75, 1)),
    LabelingFunction("shouted_word_share", (0, 0.05), (0, 0.3)),
    LabelingFunction("short_word_share", (0.15, 0.7), (0.08, 0.9), min_words=30),
    LabelingFunction("sentence_end_share", (0.03, 0.25), (0.005, 0.5), min_words=100),
    LabelingFunction("mean_word_length", (3.5, 9), (3, 12), min_words=20),
    LabelingFunction("echo_share", (0, 0.05), (0, 0.3), min_words=4),
    LabelingFunction("top_word_share", (0, 0.12), (0, 0.3), min_words=20),
    LabelingFunction("word_variety", (0.85, inf), (0.75, inf), min_words=8),
)

# Features of shorter texts are scaled down; otherwise their high relative word frequencies would look like repetition.
_FULL_WEIGHT_WORDS = 30
_WORD_ALPHABET = build_alphabet(rb"\S", fold_case=False)
_CHAR_CLASSES = (
    "lower",
    "capital",
    "digit",
    "stop",
    "shout",
    "mark",
    "symbol",
    "syllable",
)
_PUNCTUATION_BY_CLASS = {"stop": ".?…。？।؟۔", "shout": "!！", "mark": "-,;:'\"()"}
# Unicode character name prefixes for scripts that are syllabic or do not separate words with spaces.
_SYLLABIC_SCRIPTS = (
    "CJK",
    "HANGUL",
    "HIRAGANA",
    "KATAKANA",
    "KHMER",
    "LAO",
    "MYANMAR",
    "THAI",
    "TIBETAN",
)
_MAX_SYLLABLE_SHARE = 0.2


@cache
def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        is_syllable = unicodedata.name(character, "").startswith(_SYLLABIC_SCRIPTS)
        return "syllable" if is_syllable else "capital" if category == "Lu" else "lower"
    is_mark = (category[0] in "PZ" or category == "Cf") and not character.isascii()
    default_class = "digit" if category == "Nd" else "mark" if is_mark else "symbol"
    return next(
        (
            char_class
            for char_class, chars in _PUNCTUATION_BY_CLASS.items()
            if character in chars
        ),
        default_class,
    )


def _count_char_classes(words: StringBuffer) -> np.ndarray:
    """Count the characters of each class in each word, with one row per class and one column per word."""
    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_lookup = np.bincount(code_points, minlength=1)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = _CHAR_CLASSES.index(_classify_char(chr(code_point)))
    flat_indices = class_lookup[code_points] * len(words) + np.repeat(
        np.arange(len(words)), words.sums(words.data & 0xC0 != 0x80)
    )
    return np.bincount(flat_indices, minlength=len(words) * len(_CHAR_CLASSES)).reshape(
        len(_CHAR_CLASSES), len(words)
    )


class TextSignals:
    """Per-text word statistics for a batch of texts."""

    def __init__(self, texts: StringBuffer):
        self.words = texts.words(_WORD_ALPHABET)
        self._distinct, self._numbers = self.words.spellings.distinct()
        self._kinds = _count_char_classes(self._distinct)
        self._follows = np.diff(self.words.owners, prepend=-1) == 0
        self._echoes = self._follows & (self._numbers == np.roll(self._numbers, 1))

    def _tally(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count per-word values (each below 2**32) by text, returning text index, value and count arrays."""
        packed_keys, counts = np.unique(
            self.words.owners << 32 | values, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts

    def measures(self) -> dict[str, np.ndarray]:
        """Compute the per-text metrics used by the labeling functions."""
        n_texts = len(self.words.counts)
        n_words = np.maximum(self.words.counts, 1)
        text_ids, word_ids, counts = self._tally(self._numbers)
        class_counts = dict(zip(_CHAR_CLASSES, self._kinds))
        lengths = self._kinds.sum(axis=0)
        letter_counts = (
            class_counts["lower"] + class_counts["capital"] + class_counts["syllable"]
        )
        top_counts = np.zeros(n_texts, np.int64)
        np.maximum.at(top_counts, text_ids, counts)

        def sum_per_text(per_distinct_word: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, counts * per_distinct_word[word_ids], n_texts)

        n_chars = np.maximum(sum_per_text(lengths), 1)
        n_letters = sum_per_text(letter_counts)
        return {
            "syllable_share": sum_per_text(class_counts["syllable"])
            / np.maximum(n_letters, 1),
            "letter_share": n_letters / n_chars,
            "symbol_share": sum_per_text(class_counts["symbol"]) / n_chars,
            "digit_share": sum_per_text(class_counts["digit"]) / n_chars,
            "capital_share": sum_per_text(class_counts["capital"] * (letter_counts > 1))
            / np.maximum(n_letters, 1),
            "plain_word_share": sum_per_text(
                (class_counts["symbol"] == 0) & (class_counts["shout"] < 2)
            )
            / n_words,
            "shouted_word_share": sum_per_text(class_counts["shout"] > 0) / n_words,
            "short_word_share": sum_per_text((letter_counts > 0) & (letter_counts <= 3))
            / n_words,
            "sentence_end_share": sum_per_text(
                class_counts["stop"] + class_counts["shout"] > 0
            )
            / n_words,
            "mean_word_length": n_chars / n_words,
            "echo_share": np.bincount(
                self.words.owners[self._echoes], minlength=n_texts
            )
            / n_words,
            "top_word_share": top_counts / n_words,
            "word_variety": np.log1p(np.bincount(text_ids, minlength=n_texts))
            / np.log1p(n_words),
        }

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per labeling function."""
        metrics, columns = self.measures(), []
        for (
            metric,
            usual_range,
            possible_range,
            min_words,
            needs_spaces,
        ) in LABELING_FUNCTIONS:
            value = metrics[metric]
            is_unspaced = metrics["syllable_share"] > _MAX_SYLLABLE_SHARE
            should_abstain = (
                self.words.counts < min_words
            ) | needs_spaces & is_unspaced
            conditions = [
                should_abstain,
                value == value.clip(*usual_range),
                value != value.clip(*possible_range),
            ]
            columns.append(np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN))
        return np.column_stack(columns).astype(np.int8)

    def features(self, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO format (text index, feature index, value). Duplicate entries are additive.

        The features are hashed words, word shapes and shape bigrams. Each value is the square root of the
        fraction of the text's words that have the feature, so long texts weigh no more than medium-length ones.
        """
        vocabulary = self._distinct
        byte_positions = ranges(np.ones_like(vocabulary.lengths), vocabulary.lengths)
        word_hashes = vocabulary.sums(
            mix64(byte_positions << 8 | vocabulary.data).view(np.int64)
        )
        class_signatures = 3 ** np.arange(len(_CHAR_CLASSES)) @ np.minimum(
            self._kinds, 2
        )
        shapes = (np.minimum(self._kinds.sum(axis=0) // 4, 3) + 4 * class_signatures)[
            self._numbers
        ]
        shape_bigrams = (
            np.roll(shapes, 1) * self._follows << 1 | self._echoes
        ) + 1 << 16 | shapes
        feature_groups = (word_hashes[self._numbers], shapes, shape_bigrams)
        group_counts = [
            self._tally(mix64(group).view(np.int64) % n_features)
            for group in feature_groups
        ]
        text_ids, feature_ids, counts = map(np.concatenate, zip(*group_counts))
        return (
            text_ids,
            feature_ids,
            np.sqrt(
                counts / np.maximum(self.words.counts[text_ids], _FULL_WEIGHT_WORDS)
            ),
        )
