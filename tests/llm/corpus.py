"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMN_NAMES = [column.split()[0] for column in SCHEMA.split(",")]
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zä".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score size key row block node kept length offset bytes doc variant weight label host shard copies".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", ",", "."])
        for _ in range(num_words)
    )


def replace_words(text: str, positions) -> str:
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank, very long and unusual texts, duplicate rows and IDs, and null IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, generate_text(9003, 30_000)),
        (
            9004,
            "Zwölf Boxkämpfer\x0bjagen 😀 \x00 quer\r\nüber <den> #Deich, it's 2024",
        ),
        (9005, generate_text(9005, 60)),
        (9005, generate_text(9005, 60)),
        (9006, generate_text(9006, 40)),
        (9006, generate_text(9007, 40)),
        (None, generate_text(9008, 40)),
        (None, None),
        (-5, "a" * 500),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, sources=("b", "a", None, "Z")) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    records = [
        (doc_id, text, None, sources[(doc_id or 0) % len(sources)], len(text or ""))
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(COLUMN_NAMES, row)) for row in records]),
            SCHEMA,
        ).repartition(3)
    )


def rows_equal(actual, expected) -> bool:
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
