"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All stages except the last
preserve the input columns. Nulls, blank texts, ties and duplicate rows are handled as documented by each
operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language_id import fit_language_model, filter_by_language_score
from shelfcast.llm.line_templates import TemplateSettings, drop_template_lines
from shelfcast.llm.packing import split_into_pieces, pack_pieces
from shelfcast.llm.queries import is_held_out, read_table
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is unlikely to be in any language found in ``lang``.

    If no document is labelled, there are no languages to score against, so every document with a letter is kept.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, drop documents left blank as a result, and recompute ``n_chars`` if present.

    Near-duplicates are left intact, so that the next stage can keep one full copy instead of a fragment of each.
    """
    cleaned_df = drop_template_lines(docs, TemplateSettings(keep_near_copies=True))
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per cluster linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens, splitting long documents into chunks first."""
    return pack_pieces(split_into_pieces(docs, max_tokens=2048), max_tokens=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
