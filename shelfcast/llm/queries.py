"""Queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from shelfcast.llm.byte_bpe import ByteBpe, encode_documents
from shelfcast.llm.decontamination import find_benchmark_overlap
from shelfcast.llm.exact_dedup import group_exact_duplicates
from shelfcast.llm.filter_audit import audit_filters
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.line_templates import find_template_lines
from shelfcast.llm.packing import split_into_pieces, pack_pieces
from shelfcast.llm.quality import fit_quality_model, score_quality
from shelfcast.llm.repeats import remove_duplicate_substrings
from shelfcast.llm.simhash import group_near_duplicates
from shelfcast.llm.style_tree import extract_main_text
from shelfcast.llm.token_alignment import TokenizerPair, align_tokenizers


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents, selected by id hash, that are held out to evaluate language identification."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line, along with its length."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    articles = pages.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the labeled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a model trained only on weak labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 2.
    """
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for duplicate substrings of 100+ bytes, with a digest of the remainder."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or each piece of a long one, a position in a 2,048-token training sequence."""
    return pack_pieces(
        split_into_pieces(read_table(spark, data_dir, "documents"), max_tokens=2048),
        max_tokens=2048,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items matched."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report which lines were dropped."""
    cleaned = find_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license (or null) and all matches with their coverage and spans."""
    best_match = get("matches", 0)
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license_id", "coverage")),
        "matches",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count in the multilingual vocabulary, with digests of its ids and decoded bytes."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), ByteBpe.from_file(), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what the five standard filters remove at each step of all 120 orderings."""
    return audit_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and include a digest of the alignment groups."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    aligned = align_tokenizers(
        read_table(spark, data_dir, "documents"),
        TokenizerPair.from_files(),
        groups_as=hash_groups,
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
