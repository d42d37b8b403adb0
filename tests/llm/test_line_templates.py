"""Tests for template mining and line removal, using synthetic templates and a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import line_templates
from shelfcast.llm.line_templates import (
    TemplateSettings,
    drop_template_lines,
    find_template_lines,
)
from shelfcast.llm.queries import texts_without_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    id_sort_key,
    generate_text,
)


def reference_templates(lines):
    """Map each line, given as a tuple of tokens, to its template."""
    masked = {
        line: tuple(
            "<*>" if re.search("[0-9@]|://", token) else token for token in line
        )
        for line in lines
    }
    masked = {
        line: tokens
        for line, tokens in masked.items()
        if 2 * tokens.count("<*>") <= len(tokens)
    }
    leaves, templates = defaultdict(set), {}
    for tokens in masked.values():
        if len(tokens) >= 4:
            leaves[len(tokens), tokens[:2]].add(tokens)
    for variants in leaves.values():
        pairs_by_variant = {
            tokens: {pair for pair in list(enumerate(tokens))[2:] if pair[1] != "<*>"}
            for tokens in variants
        }
        support = Counter(pair for pairs in pairs_by_variant.values() for pair in pairs)
        for tokens, pairs in pairs_by_variant.items():
            for min_support in sorted({support[pair] for pair in pairs}, reverse=True):
                constants = {pair for pair in pairs if support[pair] >= min_support}
                n_matches = sum(
                    {pair for pair in other if support[pair] >= min_support}
                    == constants
                    for other in pairs_by_variant.values()
                )
                min_matches = max(
                    3, min_support / 2 if len(constants) > 1 else 0.2 * len(variants)
                )
                if 2 * (len(constants) + 2) >= len(tokens) and n_matches >= min_matches:
                    templates[tokens] = (len(tokens), tokens[:2], frozenset(constants))
                    break
    return {
        line: templates.get(masked[line], masked[line]) if line in masked else line
        for line in lines
    }


def reference_template_results(rows, min_documents):
    texts = dict.fromkeys(
        text
        for _, text in sorted(rows, key=lambda row: id_sort_key(row[0]))
        if text is not None
    )
    parsed = {
        text: [tuple(re.findall(r"\S+", line, re.ASCII)) for line in text.split("\n")]
        for text in texts
    }
    templates = reference_templates(
        {line for lines in parsed.values() for line in lines if line}
    )
    texts_by_template = defaultdict(list)
    results = {None: (None, 0, [])}
    for text, lines in parsed.items():
        for template in {templates[line] for line in lines if line in templates}:
            texts_by_template[template].append(text)
    for text, lines in parsed.items():
        raw_lines, matching_texts = text.split("\n"), [
            texts_by_template.get(templates.get(line), []) for line in lines
        ]
        dropped = [
            n
            for n in range(len(raw_lines))
            if len(matching_texts[n]) >= min_documents * (5 if len(lines[n]) < 3 else 1)
        ]
        first_seen = {n for n in dropped if matching_texts[n][0] == text}
        if any(len(lines[n]) > 20 for n in first_seen) or 2 * sum(
            len(raw_lines[n].encode()) for n in dropped
        ) > len(text.encode()):
            dropped = [n for n in dropped if n not in first_seen]
        results[text] = (
            "\n".join(line for n, line in enumerate(raw_lines) if n not in dropped),
            len(raw_lines),
            dropped,
        )
    return sort_rows((doc_id, *results[text]) for doc_id, text in rows)


def test_removes_only_template_lines_with_numeric_or_word_fields(spark):
    def random_name(seed):
        return "".join(random.Random(seed).choices("abcdefghij", k=8))

    bodies = {
        n: f"Of the {generate_text(n, 6)}\n\n{n} {n + 7}  {n * n}\nYes.\n  {generate_text(-n, 40)} "
        for n in range(1, 31)
    }
    rows = [
        (
            n,
            f"Posted by {random_name(n)} in the {random_name(n + 99)} forum\n{text}\n Page {n}\tof 30\r\nMail to {random_name(n)}@a.test",
        )
        for n, text in bodies.items()
    ]
    assert sort_rows(find_template_lines(make_documents_df(spark, rows))) == sort_rows(
        (n, text, 8, [0, 6, 7]) for n, text in bodies.items()
    )


@pytest.mark.parametrize("n_unrelated", [0, 130, 1500])
def test_finds_multiple_templates_in_one_leaf_despite_unrelated_lines(
    spark, n_unrelated
):
    rng = random.Random(0)

    def random_words(count):
        return " ".join(
            rng.choice(["the", *["".join(rng.choices("abcdefg", k=7))] * 9])
            for _ in range(count)
        )

    templates = (
        "This is Q{} reporting from the newsroom",
        "This is a paid message by Q{}",
    )
    rows = [
        (n, f"{generate_text(n, 40)}\n{templates[n % 2].format(random_words(1))}")
        for n in range(60)
    ]
    rows += [
        (100 + n, f"{generate_text(-n - 1, 12)}\nThis is {random_words(5)}")
        for n in range(n_unrelated)
    ]
    result_df = find_template_lines(make_documents_df(spark, rows)).select(
        "doc_id", "dropped_lines"
    )
    assert sort_rows(result_df) == sort_rows(
        (n, [1] if n < 60 else []) for n, _ in rows
    )


def test_removes_short_lines_only_at_higher_frequency_threshold(spark):
    bodies = {
        n: f"{generate_text(n, 40)}\n\n \t\n{n}" + "\nYes." * (n > 0) for n in range(50)
    }
    rows = [
        (n, f"Advertisement\n Read  more\nPage {n}\n{text}")
        for n, text in bodies.items()
    ]
    result_df = find_template_lines(make_documents_df(spark, rows)).drop("n_lines")
    assert sort_rows(result_df) == sort_rows(
        (n, text, [0, 1, 2]) for n, text in bodies.items()
    )


@pytest.mark.parametrize("n_words", [21, 25, 20_000])
def test_keeps_long_template_with_word_field_only_in_first_document(spark, n_words):
    words = generate_text("notice", n_words).split()
    bodies = {n: generate_text(n, 60) for n in range(12)}
    rows = [
        (n, " ".join([*words[:9], "Q" + "x" * n, *words[10:]]) + f"\n{text}")
        for n, text in bodies.items()
    ]
    result_df = find_template_lines(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert sort_rows(result_df) == sort_rows([rows[0], *list(bodies.items())[1:]])


def test_counts_exact_duplicates_once_and_keeps_first_near_duplicate_intact(spark):
    duplicated = generate_text("copied", 50)
    reposted = generate_text("reposted", 50)
    rows = [(n, duplicated) for n in range(12)] + [
        (100 + n, f"{reposted}\n{generate_text(n, 90)}") for n in range(12)
    ]
    docs_df = make_documents_df(spark, [*rows, (200, reposted), (201, ""), (202, None)])
    cleaned_df = drop_template_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        *rows[:13],
        *((100 + n, generate_text(n, 90)) for n in range(1, 12)),
        (201, ""),
        (202, None),
    ]
    assert sort_rows(cleaned_df.select("doc_id", "text")) == sort_rows(expected)


def test_dense_parse_tree_matches_reference(spark):
    rng = random.Random(5)
    words = ["a", "a", "a", "b", "7", *"cdefghijklm"]

    def random_line():
        return " ".join(
            rng.choices("ab", k=2)
            + rng.choices(words, k=rng.choice([0, 1, 2, 3, 4, 19]))
        )

    rows = [(n, "\n".join(random_line() for _ in range(8))) for n in range(150)]
    assert sort_rows(
        find_template_lines(
            make_documents_df(spark, rows), TemplateSettings(min_documents=4)
        )
    ) == reference_template_results(rows, 4)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(None, generate_text("repeated", 60) + "\n")], []],
    ids=["odd", "empty"],
)
def test_edge_cases_match_reference(spark, rows):
    assert sort_rows(
        find_template_lines(
            make_documents_df(spark, rows), TemplateSettings(min_documents=2)
        )
    ) == reference_template_results(rows, 2)


def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr(line_templates, "materialize", lambda rows, label: rows)
    texts_without_boilerplate(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    assert sort_rows(
        texts_without_boilerplate(spark, sample_dir).drop("n_dropped")
    ) == reference_template_results(sample_rows, 10)
