"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

SYLLABLES = ["ba", "ko", "mi", "tu", "ré", "sha", "lo", "ven", "ñu", "dar", "pi", "ß"]
# Names that collide with the operators' output or intermediate columns, and names that need escaping.
CONFLICTING_COLUMN_NAMES = [
    *[
        "n_words",
        "spans",
        "Score",
        "row_key",
        "text_hash",
        "node",
        "component",
        "position",
        "key",
        "count",
        "copy",
    ],
    *[
        "remaining",
        "marked_id",
        "item_ids",
        "contaminated",
        "length",
        "task",
        "_place",
        "_other_0",
        "a.b",
        "`",
    ],
]


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for pos, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words(seed, num_edits),
    ):
        tokens[pos] = word
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    passage = generate_text("passage", 70)
    page = generate_text("page", 300)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, page),
        (7, page.replace(" ", " \n ").replace("ko", "KO")),
        (8, replace_words(page, 8, 3)),
        (9, f"{generate_text(9, 40)} {passage}"),
        (9, f"{passage} {generate_text('nine', 40)}"),
        (10, generate_text(10, 60)),
        (10, generate_text(10, 60)),
        (None, f"{generate_text('nobody', 20)} {passage} {generate_text('none', 20)}"),
        (None, page),
        (None, None),
        (-3, f"{passage}, {passage}"),
        (2**62, generate_text("long", 60_000) + f" {passage}"),
        (11, "a" * 3000),
        (12, "la di da " * 300),
        (13, "\U0001f600 漢字\x00é no break İstanbul " * 3 + "x" * 40),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def assert_columns_preserved(df: DataFrame, *replaced_cols: str) -> None:
    """Assert that column names are unique and all conflicting columns except ``replaced_cols`` are unchanged."""
    assert len(df.columns) == len({name.lower() for name in df.columns})
    row = df.first().asDict()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced_cols
    )
