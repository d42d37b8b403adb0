"""Small corpora for the text operator tests. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.tables import create_small_df

SYLLABLES = {
    "en": "th he an ing ed ly wh sh ou ea st nd".split(),
    "de": "sch ung keit ein ver ü ä ß pf tz lich ge".split(),
    "fr": "é è eau oi que ç aux ê ier elle tre ment".split(),
    "ru": "ст ов ни ка ль ра по ть ый же чи до".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bits count content digest fingerprint first found group_size host key kept lang_pred layout leaf length line
    mask n_words offset outline piece place rank root row score shard start template text_key tokens votes word
    before decoded fails filter good groups ids pairs part radix slot step
""".split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate a single line of synthetic sentences, deterministic for the given arguments."""
    rng = random.Random(f"{seed}-{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "x"),
    (5, generate_text("repeated", 60)),
    (5, generate_text("repeated", 60)),
    (5, generate_text("same id", 60)),
    (None, generate_text("no id", 60)),
    (None, generate_text("repeated", 60)),
    (None, None),
    (-7, "Ünïcödé 文字 🙂 \x00 no\u00a0break <|endoftext|> it's"),
    (2**62, "12 34 ... 56 !!!"),
    (8, "a" * 30_000),
    (9, "\n".join(generate_text(line, 90) for line in range(900))),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows) -> list[tuple]:
    """Return a DataFrame or iterable of rows as a deterministically sorted list of tuples."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a key that sorts ids in ascending order, nulls last."""
    return doc_id is None, doc_id or 0
