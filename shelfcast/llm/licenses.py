"""Detect licence texts and statements in documents.

Templates and documents are both normalized to letters and digits and fingerprinted by winnowing. An inverted index
of template fingerprints yields candidate templates and positions, and a banded word alignment measures template
coverage. Consecutive alignments are chained. The k-grams are short enough to match one-line statements, so all
templates use the same code path. The index is broadcast, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.alignment import GAP, MATCH, banded_align
from shelfcast.llm.license_texts import LicenseTemplate, default_templates
from shelfcast.llm.strings import (
    StringBuffer,
    TokenizedTexts,
    build_alphabet,
    batch_ranges,
    lengths_to_offsets,
    ranges,
)
from shelfcast.llm.winnowing import winnow
from shelfcast.llm.workers import map_texts

_WORD_ALPHABET = build_alphabet(rb"[0-9A-Za-z]")
# Any common substring of _WINDOW letters and digits is guaranteed to produce a shared fingerprint.
_GRAM, _WINDOW = 5, 6
# Align a text only if it has this fraction of the fingerprints expected at minimum coverage, minus the slack.
_SEED_SHARE, _SEED_SLACK = 0.4, 2
# Isolated seeds are noise. A diagonal needs this many seeds, or a quarter of the required total if that is lower.
_MIN_COLLINEAR_SEEDS = 8
_GRANT_PREFIX = re.compile(
    rb"(?:\bunder|\blicen[cs]e\W*[:=])(?:\W+(?:an?|and|conditions|of|terms|the))*\W*\Z",
    re.IGNORECASE,
)
_GRANT_CONTEXT_WORDS = 8
_NAME_CONTINUATION = re.compile(rb"-(?!licen[cs]e)[0-9a-z]|\.[0-9]", re.IGNORECASE)
_SEED_BATCH_SIZE = 1 << 20
_MAX_TEMPLATE_BYTES = 16 << 20
_MATCHES_SCHEMA = (
    "array<struct<license_id: string, coverage: double, start: long, end: long>>"
)


class _Match(NamedTuple):
    score: int
    coverage: float
    license_id: str
    first_word: int
    last_word: int


def _winnow_fingerprints(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the winnowed fingerprint hashes of the texts and the index of the word in which each starts."""
    fingerprints = winnow(
        StringBuffer(words.spellings.data, words.spellings.offsets[words.offsets]),
        _GRAM,
        _WINDOW,
    )
    return fingerprints.hash, words.spellings.owner(fingerprints.position)


def _chain_alignments(alignments: list[tuple[int, list]]) -> list[tuple[int, list]]:
    """Return the best collinear chain ending at each alignment, using the same gap penalty as within an alignment."""
    chains, max_score = [], 0
    for score, pairs in sorted(
        alignments, key=lambda alignment: alignment[1][-1][::-1]
    ):
        best_chain = score, pairs
        for prev_score, prev_pairs in reversed(chains):
            template_pos, text_pos = prev_pairs[-1]
            if max_score + GAP * (pairs[0][1] - text_pos - 1) <= 0:
                break
            if suffix := [
                pair for pair in pairs if pair[0] > template_pos and pair[1] > text_pos
            ]:
                gap = max(suffix[0][0] - template_pos, suffix[0][1] - text_pos) - 1
                chain_score = (
                    prev_score + GAP * gap + score - MATCH * (len(pairs) - len(suffix))
                )
                if chain_score > best_chain[0]:
                    best_chain = chain_score, prev_pairs + suffix
        chains.append(best_chain)
        max_score = max(max_score, best_chain[0])
    return chains


def _key_phrase_ranges(template: LicenseTemplate) -> list[range]:
    """Return the word index range of each key phrase's first occurrence in the template."""
    words = template.text.encode().translate(_WORD_ALPHABET).split()
    phrase_ranges = []
    for phrase in template.key_phrases:
        phrase_words = phrase.encode().translate(_WORD_ALPHABET).split()
        starts = [
            i
            for i in range(len(words))
            if phrase_words and words[i : i + len(phrase_words)] == phrase_words
        ]
        if not starts:
            raise ValueError(
                f"the template of {template.license_id} lacks its key phrase '{phrase}'"
            )
        phrase_ranges.append(range(starts[0], starts[0] + len(phrase_words)))
    return phrase_ranges


class TemplateIndex:
    """Tokenized templates and an inverted index from their sorted fingerprints to template and word position."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float = 0.6,
        band: int = 16,
    ):
        self.templates = templates
        self.min_coverage = min_coverage
        self.band = band
        texts = StringBuffer.of([template.text.encode() for template in templates])
        if len(texts.data) > _MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"the templates exceed {_MAX_TEMPLATE_BYTES} bytes; scan for some of them at a time"
            )
        words = texts.words(_WORD_ALPHABET)
        self.vocabulary, word_ids = words.spellings.distinct()
        self.spelled = np.split(word_ids, words.offsets[1:-1])
        self.keys = list(map(_key_phrase_ranges, templates))

        hashes, positions = _winnow_fingerprints(words)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.holders = words.owners[positions[order]]
        self.places = positions[order] - words.offsets[self.holders]
        if (
            min_coverage <= 0
            or (np.diff(words.spellings.offsets[words.offsets]) < 2 * _GRAM).any()
        ):
            raise ValueError(
                f"min_coverage must be positive, and a template needs {2 * _GRAM} letters or digits"
            )
        min_seeds = (
            _SEED_SHARE
            * min_coverage
            * np.bincount(self.holders, minlength=len(templates))
        )
        self.seeds_needed = np.maximum(min_seeds - _SEED_SLACK, 1)
        phrases = (
            StringBuffer.of([phrase.encode() for phrase in template.key_phrases])
            for template in templates
        )
        self.key_hashes = [
            set(_winnow_fingerprints(buffer.words(_WORD_ALPHABET))[0].tolist())
            for buffer in phrases
        ]

    def candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Yield (text index, template index, seeds) for each pair that shares enough fingerprints.

        Seeds are (diagonal, word position) tuples in descending diagonal order. A contiguous key phrase has the
        same fingerprints at any position, so all key phrase fingerprints must be present.
        """
        hashes, positions = _winnow_fingerprints(words)
        in_index = pc.is_in(hashes, pa.array(self.hashes)).to_numpy(
            zero_copy_only=False
        )
        hashes, positions = hashes[in_index], positions[in_index]
        starts, ends = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        text_offsets = np.searchsorted(positions, words.offsets)
        for start, end in batch_ranges(
            lengths_to_offsets(ends - starts)[text_offsets], _SEED_BATCH_SIZE
        ):
            batch = slice(text_offsets[start], text_offsets[end])
            sizes = ends[batch] - starts[batch]
            yield from self._well_seeded(
                words, ranges(starts[batch], sizes), np.repeat(positions[batch], sizes)
            )

    def _well_seeded(
        self, words: TokenizedTexts, postings: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, list]]:
        text_indices = words.owners[positions]
        positions = positions - words.offsets[text_indices]
        diagonals = positions - self.places[postings]
        pair_keys = text_indices * len(self.templates) + self.holders[postings]
        order = np.lexsort([-diagonals, pair_keys])
        pair_keys, starts, counts = np.unique(
            pair_keys[order], return_index=True, return_counts=True
        )
        is_candidate = (
            counts >= self.seeds_needed[pair_keys % max(len(self.templates), 1)]
        )
        for pair_key, start, count in zip(
            pair_keys[is_candidate].tolist(), starts[is_candidate], counts[is_candidate]
        ):
            (text_idx, template_idx), seeds = (
                divmod(pair_key, len(self.templates)),
                order[start : start + count],
            )
            if self.key_hashes[template_idx].issubset(
                self.hashes[postings[seeds]].tolist()
            ):
                _, diagonal_ids, diagonal_counts = np.unique(
                    diagonals[seeds], return_inverse=True, return_counts=True
                )
                seeds = seeds[
                    diagonal_counts[diagonal_ids]
                    >= min(_MIN_COLLINEAR_SEEDS, self.seeds_needed[template_idx] / 4)
                ]
                if len(np.unique(postings[seeds])) >= self.seeds_needed[template_idx]:
                    yield text_idx, template_idx, list(
                        zip(diagonals[seeds].tolist(), positions[seeds].tolist())
                    )

    def _alignments(
        self, text: np.ndarray, template_idx: int, seeds: list[tuple[int, int]]
    ) -> list[tuple[int, list]]:
        """Align the template around each band of seeds, starting from the lowest diagonal, and chain the results."""
        template = self.spelled[template_idx]
        alignments = []
        masked_text = text.copy()
        while seeds:
            min_diag, band_seeds = seeds[-1][0], []
            while seeds and seeds[-1][0] <= min_diag + self.band:
                band_seeds.append(seeds.pop())
            score, pairs = banded_align(
                template,
                masked_text,
                min_diag - self.band,
                band_seeds[-1][0] + self.band,
            )
            if pairs:
                # Drop the seeds this alignment covers. If it meets min_coverage by itself, also mask its words, as
                # the template may repeat within the same band. Otherwise, drop the seeds on the lowest diagonal.
                alignments.append((score, pairs))
                first, last, is_match = (
                    pairs[0][1],
                    pairs[-1][1],
                    len(pairs) >= self.min_coverage * len(template),
                )
                if is_match:
                    masked_text[first : last + 1] = -1
                seeds += [
                    seed
                    for seed in reversed(band_seeds)
                    if (is_match or seed[0] > min_diag) and not first <= seed[1] <= last
                ]
        return _chain_alignments(alignments)

    def _names_it(
        self,
        template_idx: int,
        pairs: list,
        data: bytes,
        words: TokenizedTexts,
        text_idx: int,
    ) -> bool:
        """Check that key phrases align contiguously, do not prefix a longer name, and follow a grant if required."""
        template_to_text = dict(pairs)
        word_offset = words.offsets[text_idx]
        for span in self.keys[template_idx]:
            if not all(pos in template_to_text for pos in span) or template_to_text[
                span[-1]
            ] - template_to_text[span[0]] >= len(span):
                return False
            last = word_offset + template_to_text[span[-1]]
            end = words.starts[last] + words.spellings.lengths[last]
            if last + 1 < words.offsets[text_idx + 1] and _NAME_CONTINUATION.match(
                data, end
            ):
                return False
        if not self.templates[template_idx].needs_grant:
            return True
        name_pos = word_offset + template_to_text[self.keys[template_idx][0][0]]
        return bool(
            _GRANT_PREFIX.search(
                data[
                    words.starts[
                        max(name_pos - _GRANT_CONTEXT_WORDS, word_offset)
                    ] : words.starts[name_pos]
                ]
            )
        )

    def scan(self, texts: StringBuffer) -> list[list[tuple]]:
        """Return the licence matches for each text, as described in ``scan_licenses``."""
        words = texts.words(_WORD_ALPHABET)
        data = texts.data.tobytes()
        matches_by_text = [[] for _ in range(len(texts))]
        word_ids = pc.index_in(words.spellings.to_arrow(), self.vocabulary.to_arrow())
        word_ids = word_ids.fill_null(-1).to_numpy().astype(np.int64)
        for text_idx, template_idx, seeds in self.candidates(words):
            text = word_ids[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            license_id = self.templates[template_idx][0]
            for score, pairs in self._alignments(text, template_idx, seeds):
                coverage = len(pairs) / len(self.spelled[template_idx])
                if coverage >= self.min_coverage and self._names_it(
                    template_idx, pairs, data, words, text_idx
                ):
                    matches_by_text[text_idx].append(
                        _Match(score, coverage, license_id, pairs[0][1], pairs[-1][1])
                    )
        return [
            (
                _select_non_overlapping_spans(matches, texts, words, text_idx)
                if matches
                else []
            )
            for text_idx, matches in enumerate(matches_by_text)
        ]


def _select_non_overlapping_spans(
    matches: list[_Match], texts: StringBuffer, words: TokenizedTexts, text_idx: int
) -> list[tuple]:
    """Greedily select a text's non-overlapping matches, best first, and convert their spans to code point offsets."""
    data = texts.slice(text_idx, text_idx + 1).data
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80) + texts.offsets[text_idx]
    covered = np.zeros(words.counts[text_idx], bool)
    spans = []
    for match in sorted(
        matches, key=lambda match: (-match.score, -match.coverage, *match[2:])
    ):
        if not covered[match.first_word : match.last_word + 1].any():
            covered[match.first_word : match.last_word + 1] = True
            first = words.offsets[text_idx] + match.first_word
            last = words.offsets[text_idx] + match.last_word
            byte_span = (
                words.starts[first],
                words.starts[last] + words.spellings.lengths[last],
            )
            spans.append(
                (
                    match.license_id,
                    match.coverage,
                    *np.searchsorted(char_offsets, byte_span).tolist(),
                )
            )
    return spans


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.6,
    band: int = 16,
) -> DataFrame:
    """Find passages that contain at least ``min_coverage`` of a template's words, in order.

    Case, punctuation, line breaks and non-ASCII characters are ignored. A licence's name and version must be
    contiguous and not a prefix of a longer name or version. A name matches only in a grant or after a label, not as
    a passing mention.

    Returns one row per input row, even for null or duplicate ids: ``doc_id`` and ``matches``, best first, each with
    ``license_id``, ``coverage``, and ``start`` and ``end`` in code points. Overlaps are resolved by highest score,
    then highest coverage, then identifier order. Null or empty texts have no matches, duplicate rows get identical
    results, and long texts are not truncated. Extra columns are ignored regardless of name, and empty input
    produces empty output.

    Args:
        templates: Templates to search for. Defaults to ``default_templates()``.
        band: Maximum shift, in words, that insertions and deletions may cause within one alignment. Longer gaps
            are bridged by chaining if the score before the gap exceeds the gap penalty.
    """
    spark = documents.sparkSession
    index = TemplateIndex(
        default_templates() if templates is None else templates, min_coverage, band
    )
    broadcast_index = spark.sparkContext.broadcast(index)
    match_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    matches = map_texts(
        spark,
        lambda texts: pa.array(broadcast_index.value.scan(texts), match_type),
        _MATCHES_SCHEMA,
    )
    return documents.select("doc_id", matches.alias("matches"))
