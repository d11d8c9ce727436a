"""Small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "digest",
    "score",
    "label",
    "cell",
    "range",
    "spans",
    "first",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "ÉCOLE İstanbul ΟΔΟΣ é 日本語 🙂🙂\x00 nul space line"),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
    (None, "a row without an id"),
    (-(2**63), "the least id"),
    (9006, " ".join(f"w{i}" for i in range(160_000))),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of id, text and any ``extra_schema`` columns, plus ``CONFLICTING_COLUMNS``."""
    schema = (
        "doc_id long, text string"
        + extra_schema
        + "".join(f", `{name}` int" for name in CONFLICTING_COLUMNS)
    )
    return spark.createDataFrame(
        [(*row, *[7] * len(CONFLICTING_COLUMNS)) for row in rows], schema
    ).coalesce(3)


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdfglmnprst"
) -> str:
    """Generate a text of random words, biased toward short ones."""
    words = (
        "".join(rng.choices(alphabet, k=rng.choice((1, 2, 2, 4, 7))))
        for _ in range(num_words)
    )
    return " ".join(words)


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)
