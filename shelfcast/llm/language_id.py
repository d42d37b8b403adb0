"""Language identification with one unigram model per language over a fixed, public vocabulary of subword pieces.

A text's likelihood is the sum over all of its segmentations. Pieces never cross word boundaries, so that sum
factorizes over words and each distinct word is scored only once. Training counts the words in the labelled
corpus and runs expectation-maximization on those counts; only the piece totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm.piece_lattice import PieceVocabulary
from shelfcast.llm.strings import (
    SPACE,
    StringBuffer,
    build_alphabet,
    lengths_to_offsets,
)
from shelfcast.llm.tokens import resolve_tokenizer_path
from shelfcast.llm.workers import CHUNK_BYTES, map_texts, struct_array, to_utf8_bytes
from shelfcast.shipping import ship_package
from shelfcast.sources.scratch import materialize

UNDETERMINED = "und"
_LETTER_ALPHABET = build_alphabet(rb"[A-Za-z\x80-\xFF]")
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 0.01


def _normalize_words(words: StringBuffer) -> StringBuffer:
    """Lowercase each word and prepend a space, as the models expect."""
    lowered = StringBuffer.of(pc.utf8_lower(words.to_arrow().cast(pa.large_string())))
    return StringBuffer(
        np.insert(lowered.data, lowered.offsets[:-1], SPACE),
        lengths_to_offsets(lowered.lengths + 1),
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Piece log probabilities, with one column for each of ``languages``."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def _log_likelihoods(self, texts: StringBuffer) -> np.ndarray:
        """Return each text's log likelihood per language, with a final column for a uniform background model."""
        log_probs = np.column_stack(
            [self.log_probs, np.full(len(self.log_probs), -np.log(len(self.log_probs)))]
        )
        words = texts.words(_LETTER_ALPHABET)
        unique_words, word_ids = words.spellings.distinct()
        word_scores = self.vocabulary.log_likelihoods(
            _normalize_words(unique_words), log_probs
        ).T.copy()
        return np.column_stack(
            [
                np.bincount(words.owners, scores[word_ids], len(texts))
                for scores in word_scores
            ]
        )

    def predict(self, texts: StringBuffer) -> pa.Array:
        """Return each text's most likely language and its posterior over the known languages plus an unknown class."""
        if not self.languages:
            return struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        log_joint = self._log_likelihoods(texts) + np.append(
            self.log_priors, np.log(_SMOOTHING)
        )
        posterior = np.exp(
            log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        has_letter = pc.match_substring_regex(
            texts.to_arrow().view(pa.large_string()), r"\pL"
        )
        best_lang = pa.array(self.languages).take(log_joint[:, :-1].argmax(axis=1))
        return struct_array(
            lang_pred=pc.if_else(has_letter, best_lang, UNDETERMINED),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def _split_by_language(
    partition: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in partition:
        for lang in pc.unique(batch["lang"]):
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(partition):
        for texts in StringBuffer.of(batch["text"]).chunks(CHUNK_BYTES):
            unique_words, word_ids = texts.words(_LETTER_ALPHABET).spellings.distinct()
            words = _normalize_words(unique_words).to_arrow().cast(pa.binary())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(words)),
                    "word": words,
                    "count": np.bincount(word_ids),
                }
            )


def _count_pieces(
    shared: Broadcast, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for lang, batch in _split_by_language(partition):
        lang_idx = model.languages.index(lang.as_py())
        words = StringBuffer.of(batch["word"])
        word_counts = batch["count"].to_numpy()
        counts = model.vocabulary.expected_counts(
            words, word_counts, model.log_probs[:, lang_idx]
        )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "piece": piece_ids,
                "column": np.full(len(piece_ids), lang_idx),
                "count": counts[piece_ids],
            }
        )


def fit_language_model(
    documents: DataFrame,
    *,
    vocabulary_path: str | None = None,
    iterations: int = 3,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on the full text of every row with non-null ``text`` and ``lang``. Rows are not deduplicated.

    Args:
        vocabulary_path: Path to a SentencePiece model, ``piece_bpe_32k.model`` by default. Only its pieces are used.
        max_languages: Maximum number of distinct labels; more raise ``ValueError``. The default limits the model
            to 128 MB with the default vocabulary.
    """
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = PieceVocabulary.from_sentencepiece(
        vocabulary_path or resolve_tokenizer_path("piece_bpe_32k.model")
    )
    labelled_df = documents.filter("lang IS NOT NULL AND text IS NOT NULL")
    labelled_df = labelled_df.select(
        col("lang").cast("string"), to_utf8_bytes("text").alias("text")
    )
    docs_per_lang = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"the documents are labelled with more than {max_languages} languages"
        )
    shape = (len(vocabulary.pieces), len(docs_per_lang))
    n_documents = np.array(list(docs_per_lang.values()))
    log_priors = np.log(n_documents / n_documents.sum())
    model = LanguageModel(
        vocabulary, list(docs_per_lang), log_priors, np.full(shape, -np.log(shape[0]))
    )

    word_counts_df = labelled_df.mapInArrow(
        _count_words, "lang string, word binary, count long"
    )
    word_counts_df = materialize(
        word_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count")),
        "words",
    )
    for _ in range(iterations if docs_per_lang else 0):
        count_pieces = partial(_count_pieces, spark.sparkContext.broadcast(model))
        expected_counts_df = word_counts_df.mapInArrow(
            count_pieces, "piece long, column long, count double"
        )
        piece_ids, lang_ids, totals = (
            expected_counts_df.groupBy("piece", "column").sum("count").toArrow().columns
        )
        counts = np.full(shape, np.finfo(float).tiny)
        counts[piece_ids.to_numpy(), lang_ids.to_numpy()] += totals.to_numpy()
        model = replace(
            model,
            log_probs=np.log(
                (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / shape[0]
            ),
        )
    return model


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and its probability ``score``.

    Returns one row per input row, even for null or duplicate ids. Predictions depend only on the text. Null texts
    and texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages. Texts in
    a language not seen in training score near 0. Ties are broken alphabetically by language. Long texts and words
    are not truncated. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    predictions_df = documents.select(
        "doc_id", _prediction_column(documents.sparkSession, model).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that ``identify_languages`` assigns a language scoring at least ``min_score``, with all their columns."""
    prediction = _prediction_column(documents.sparkSession, model)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
