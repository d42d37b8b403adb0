"""Remove boilerplate lines using templates mined with a fixed-depth parse tree (based on He et al., 2017).

Tokens containing a digit, an ``@`` or a URL scheme are masked up front. Each line is then assigned to a leaf by its
token count and leading tokens. A leaf can hold any number of templates. A line's other tokens are ranked by how many
distinct lines in the leaf have them at the same position. Its template is the smallest set of top-ranked tokens that
covers enough of the line and is cohesive: most lines containing the rarest token contain them all. The remaining
tokens become wildcards. As a result, unrelated lines in a leaf do not hide a template and, unlike in the original
sequential algorithm, line order does not matter. Lines whose template recurs in many documents are dropped.

The module uses only built-in Spark SQL functions. A small leaf is mined within a single partition. For large leaves,
counts are partially aggregated before the shuffle and joined back so that adaptive query execution can split a skewed
leaf or template. Texts with no recurring lines are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shelfcast.operators.joins import (
    deduplicate_and_repartition,
    join_aggregate,
    split_by_bloom_filter,
)
from shelfcast.sources.scratch import materialize

WILDCARD = "<*>"
_VARIABLE_MARKER = "[0-9@]|://"
_VARIABLE_TOKEN = f"(?<![^ ])[^ ]*?(?:{_VARIABLE_MARKER})[^ ]*"
_IRREGULAR_WHITESPACE = r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]"

# Maximum total tokens in a leaf's distinct lines for a single task to mine it. Larger leaves are distributed.
MAX_LEAF_TOKENS = 50_000


@dataclass(frozen=True)
class TemplateSettings:
    """Configuration for template mining.

    Attributes:
        min_documents: Minimum number of distinct texts for a template to count as recurring. Duplicates count once.
        depth: Number of leading tokens that determine a line's leaf.
        min_tokens: Shorter lines, such as ``Yes.`` or ``}``, can recur by chance, so they must appear in more texts.
        max_form_tokens: Longer lines are mined the same way but may be prose, so the first document keeps them.
        min_fixed_share: Minimum fraction of fixed tokens in a template. Below it, lines match only exact duplicates.
        min_cohesion: Among a leaf's distinct lines with a template's rarest token, the minimum fraction that must
            contain all of its tokens.
        min_support: Minimum fraction of the whole leaf that must match a template with only one fixed token after
            the leading ones. Replaces ``min_cohesion`` for such templates.
        min_variants: Minimum number of distinct lines required to form a template.
        short_factor: Multiplier applied to ``min_documents`` for lines shorter than ``min_tokens``.
        keep_near_copies: Leave a document unchanged if it consists mostly of long recurring lines. It is a near
            duplicate, and downstream near-duplicate detection could no longer match it with those lines removed.
    """

    min_documents: int = 10
    depth: int = 2
    min_tokens: int = 3
    max_form_tokens: int = 20
    min_fixed_share: float = 0.5
    min_cohesion: float = 0.5
    min_support: float = 0.2
    min_variants: int = 3
    short_factor: int = 5
    keep_near_copies: bool = False


def _text_key() -> Column:
    return struct(
        xxhash64("text").alias("hash"), octet_length("text").alias("size")
    ).alias("text_key")


def _parse_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each non-blank line's initial ``template``, plus ``leaf`` and ``masked`` if it can be generalized."""
    normalized_lines = split(regexp_replace("text", _IRREGULAR_WHITESPACE, " "), "\n")
    keyed = documents.select("doc_id", _text_key(), "text")
    lines = keyed.select(
        "doc_id", "text_key", posexplode(normalized_lines).alias("line_no", "line")
    )
    lines = lines.withColumn("line", trim("line")).filter(col("line") != "")
    masked = when(
        col("line").rlike(_VARIABLE_MARKER),
        regexp_replace("line", _VARIABLE_TOKEN, WILDCARD),
    )
    lines = lines.withColumn("masked", masked.otherwise(col("line"))).withColumn(
        "tokens", split("masked", " ")
    )
    n_tokens = array_size("tokens")
    n_fixed = when(
        col("masked").contains(WILDCARD), size(array_remove("tokens", WILDCARD))
    ).otherwise(n_tokens)
    is_too_generic = n_fixed < settings.min_fixed_share * n_tokens
    in_tree = ~is_too_generic & (n_tokens >= settings.depth + 2)
    return lines.select(
        "doc_id",
        "text_key",
        "line_no",
        n_tokens.alias("n_tokens"),
        (n_tokens < settings.min_tokens).alias("is_short"),
        (n_tokens > settings.max_form_tokens).alias("is_long"),
        xxhash64(when(is_too_generic, col("line")).otherwise(col("masked"))).alias(
            "template"
        ),
        when(in_tree, xxhash64(n_tokens, F.slice("tokens", 1, settings.depth))).alias(
            "leaf"
        ),
        when(in_tree, col("masked")).alias("masked"),
    )


def _filter_by_leaf_variants(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Keep the lines whose leaf has enough distinct lines (``variants``) to form a template."""
    tree_lines = lines.filter("leaf IS NOT NULL")
    leaves = (
        tree_lines.select("leaf", "template")
        .distinct()
        .groupBy("leaf")
        .agg(count("*").alias("variants"))
    )
    leaves = materialize(
        leaves.filter(col("variants") >= settings.min_variants), "leaves"
    )
    candidates, _ = split_by_bloom_filter(tree_lines, leaves, ["leaf"])
    return candidates.join(leaves, "leaf").select(
        "leaf", "variants", "n_tokens", "template", "masked"
    )


def _with_tokens(variants: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add ``tokens`` to distinct lines: hashes of (leaf, position, token), excluding leading and masked tokens.

    ``needed`` is the minimum number of these tokens that must be fixed in a template.
    """

    def hash_token(token: Column, position: Column) -> Column:
        return when(
            (token != WILDCARD) & (position >= settings.depth),
            xxhash64("leaf", position, token),
        )

    min_fixed = ceil(settings.min_fixed_share * col("n_tokens")) - settings.depth
    return variants.select(
        "leaf",
        "template",
        "variants",
        greatest(min_fixed, lit(1)).alias("needed"),
        array_compact(transform(split("masked", " "), hash_token)).alias("tokens"),
    )


def _candidate_templates(frequent_tokens: DataFrame, *key_cols: str) -> DataFrame:
    """Build a ``learned`` candidate per line and token count, from the ``n_fixed`` tokens at least that frequent."""
    levels = frequent_tokens.groupBy(*key_cols, "count").agg(
        count("*").alias("n_tokens"), bit_xor("token").alias("tokens")
    )
    window = Window.partitionBy(*key_cols).orderBy(desc("count"))
    return levels.withColumns(
        {
            "n_fixed": F.sum("n_tokens").over(window),
            "learned": bit_xor("tokens").over(window),
        }
    )


def _filter_candidates(
    candidates: DataFrame, settings: TemplateSettings, *key_cols: str
) -> DataFrame:
    """Keep candidates with enough fixed tokens. ``wanted`` is the number of lines that must share the candidate."""
    support_threshold = settings.min_support * col("variants")
    cohesion_threshold = settings.min_cohesion * col("count")
    min_count = greatest(
        when(col("n_fixed") > 1, cohesion_threshold).otherwise(support_threshold),
        lit(settings.min_variants),
    )
    return candidates.filter("n_fixed >= needed").select(
        *key_cols, "learned", "n_fixed", min_count.alias("wanted")
    )


def _select_most_general(candidates: DataFrame, *key_cols: str) -> DataFrame:
    """Select each line's most general candidate among those shared by enough lines in its leaf."""
    return (
        candidates.filter("count >= wanted")
        .groupBy(*key_cols)
        .agg(min_by("learned", "n_fixed").alias("learned"))
    )


def _mine_small_leaves(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Mine ``learned`` templates with a single shuffle. All later steps group by leaf and reuse that partitioning."""

    def with_count(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            "count", count("*").over(Window.partitionBy(column, "leaf"))
        )

    key_cols = ("template", "leaf", "variants", "needed")
    tokens = _with_tokens(deduplicate_and_repartition(lines, "leaf"), settings).select(
        *key_cols, explode("tokens").alias("token")
    )
    frequent_tokens = with_count(tokens, "token").filter(
        col("count") >= settings.min_variants
    )
    candidates = _filter_candidates(
        _candidate_templates(frequent_tokens, *key_cols), settings, "template", "leaf"
    )
    return _select_most_general(
        with_count(candidates, "learned"), "template", "leaf"
    ).drop("leaf")


def _mine_large_leaves(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Mine ``learned`` templates for leaves of any size, at the cost of shuffling one row per token."""
    variants = materialize(_with_tokens(lines.distinct(), settings), "variants")
    tokens = variants.select("template", explode("tokens").alias("token"))
    frequent_tokens = materialize(
        tokens.groupBy("token").count().filter(col("count") >= settings.min_variants),
        "tokens",
    )
    all_candidates = _candidate_templates(
        tokens.join(frequent_tokens, "token"), "template"
    ).join(variants.drop("tokens"), "template")
    candidates = materialize(
        _filter_candidates(all_candidates, settings, "template"), "proposals"
    )
    return _select_most_general(
        join_aggregate(
            candidates, candidates.groupBy("learned").count(), ["learned"], "inner"
        ),
        "template",
    )


def _generalize_templates(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign each line its most general candidate template that is shared by enough lines in its leaf."""
    eligible_lines = _filter_by_leaf_variants(lines, settings)
    is_small = expr(f"variants * n_tokens <= {MAX_LEAF_TOKENS}")
    learned = _mine_small_leaves(eligible_lines.filter(is_small), settings)
    learned = materialize(
        learned.union(_mine_large_leaves(eligible_lines.filter(~is_small), settings)),
        "learned",
    )
    maybe_matched, unmatched = split_by_bloom_filter(lines, learned, ["template"])
    lines = maybe_matched.join(learned, "template", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return lines.select(
        "doc_id",
        "text_key",
        "line_no",
        "is_short",
        "is_long",
        coalesce("learned", "template").alias("template"),
    )


def _find_recurring_lines(
    documents: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the ``recurring`` line numbers of each text.

    ``prose`` lists the long ones, and ``borrowed`` those whose template first occurs in an earlier text.
    ``lends_prose`` is true if the text holds the first occurrence of a long recurring line.
    """
    lines = materialize(_parse_lines(documents, settings), "lines")
    occurrences = (
        _generalize_templates(lines, settings)
        .groupBy("template", "text_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            collect_set("line_no").alias("line_nos"),
            F.max("is_short").alias("is_short"),
            F.max("is_long").alias("is_long"),
        )
    )
    occurrences = materialize(occurrences, "template-uses")
    first_text_key = F.min(struct(isnull("doc_id"), "doc_id", "text_key"))["text_key"]
    min_texts = settings.min_documents * when(
        F.max("is_short"), settings.short_factor
    ).otherwise(1)
    templates = occurrences.groupBy("template").agg(
        (count("*") >= min_texts).alias("recurs"), first_text_key.alias("first")
    )
    recurring = templates.filter("recurs")
    is_first = col("text_key") == col("first")
    return (
        join_aggregate(occurrences, recurring, ["template"], "inner")
        .groupBy("text_key")
        .agg(
            flatten(collect_list("line_nos")).alias("recurring"),
            flatten(collect_list(when(col("is_long"), col("line_nos")))).alias("prose"),
            flatten(collect_list(when(~is_first, col("line_nos")))).alias("borrowed"),
            F.max(is_first & col("is_long")).alias("lends_prose"),
        )
    )


def _clean_documents(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each input ``row`` with its ``lines``, the ``dropped`` line numbers and the cleaned ``text``."""
    documents = documents.withColumn("text", col("text").cast("string"))
    recurring_lines = materialize(
        _find_recurring_lines(documents, settings), "recurring-lines"
    )
    maybe_matched, unmatched = split_by_bloom_filter(
        documents.select(struct("*").alias("row"), _text_key()),
        recurring_lines,
        ["text_key"],
    )
    # Never broadcast recurring_lines: it grows with the corpus and takes many times its stored size in memory.
    rows = maybe_matched.join(
        recurring_lines.hint("merge"), "text_key", "left"
    ).unionByName(unmatched, allowMissingColumns=True)
    rows = rows.withColumn("lines", split("row.text", "\n"))
    lines = col("lines")

    def covers_most_of_text(line_nos_col: str) -> Column:
        n_bytes = aggregate(
            line_nos_col,
            lit(0).cast("long"),
            lambda acc, n: acc + octet_length(lines[n]),
        )
        return 2 * n_bytes > octet_length("row.text")

    dropped = when(
        col("lends_prose") | covers_most_of_text("recurring"), col("borrowed")
    ).otherwise(col("recurring"))
    if settings.keep_near_copies:
        dropped = when(~covers_most_of_text("prose"), dropped)
    rows = rows.withColumn("dropped", sort_array(coalesce(dropped, array())))
    remaining = transform(
        array_except(sequence(lit(0), size(lines) - 1), "dropped"), lambda n: lines[n]
    )
    text = when(size("dropped") > 0, array_join(remaining, "\n")).otherwise(
        col("row.text")
    )
    return rows.select("row", "lines", "dropped", text.alias("text"))


def find_template_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove the lines whose template recurs across documents.

    Recurring lines are removed from every document except *originals*, so that one copy of widely duplicated text
    stays in the corpus. An original is either the first document (null ids sort last) to contain a given long
    recurring line, or one that consists mostly of recurring lines. It keeps those that no earlier document contains.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` and ``dropped_lines`` (zero-based
    line numbers). Lines are split on line feeds; other whitespace is ignored for matching and preserved in the text.
    Identical texts, including duplicate rows, get the same result. A null text stays null and has no lines, an empty
    text stays empty, and texts and lines are never truncated. Other columns are ignored regardless of their names,
    and empty input produces empty output.
    """
    return _clean_documents(documents.select("doc_id", "text"), settings).select(
        "row.doc_id",
        "text",
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        col("dropped").alias("dropped_lines"),
    )


def drop_template_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Clean ``text`` as in ``find_template_lines``, keeping all columns and dropping rows that become blank."""
    cleaned = _clean_documents(documents, settings)
    row = col("row").withField("text", col("text"))
    # Use explode instead of a filter, which would be pushed down and compute every cleaned text twice.
    retained_rows = when((size("dropped") == 0) | col("text").rlike(r"\S"), array(row))
    return cleaned.select(explode(retained_rows).alias("row")).select("row.*")
