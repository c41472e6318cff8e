"""Small synthetic corpora for the tests."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None, str | None]

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = """
    doc_key row size band copies repeat rate source_key fingerprint first leader found measures
    n_words failure_bits sections matched sentence_ids held_out block_id bucket part payload content
""".split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, a few of them frequent, with 40 words per line."""
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sä",
        "bor",
        "é",
        "wix",
        "da",
        "fen",
        "ul",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if n % 40 == 39 else ", " if n % 9 == 8 else " " for n in range(n_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).capitalize()


def make_edge_case_rows() -> list[Row]:
    """Build ``(doc_id, text, source)`` rows that cover edge cases.

    These include nulls, blanks, duplicates, shared passages and a very long text.
    """
    passage = make_prose(100, 70)
    near_duplicate = make_prose(101, 900)
    rows: list[Row] = [
        (10 + n, make_prose(n, 60 + 15 * n), "abc"[n % 3]) for n in range(24)
    ]
    rows += [
        (40 + n, f"{make_prose(200 + n, 30)}{passage}{make_prose(300 + n, 25)}", "a")
        for n in range(4)
    ]
    return rows + [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f ", "b"),
        (4, "One", "b"),
        (5, "Ünï ÇODE 漢字 😀😀 a b İx é \x00 J̌ <|endoftext|> it's 3.14", "é"),
        (6, "spam and eggs " * 200, None),
        (7, "a" * 3000, "c"),
        (-8, near_duplicate, "c"),
        (2**40, near_duplicate + " more", "a"),
        (9, make_prose(102, 60_000), "c"),
        (50, make_prose(103, 80), None),
        (50, make_prose(103, 80), None),
        (51, make_prose(104, 90), "b"),
        (51, make_prose(105, 95), "b"),
        (None, make_prose(106, 70), "a"),
        (None, make_prose(0, 60), "b"),
        (None, None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with three partitions and ``CONFLICTING_COLUMNS`` added."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def make_numbered_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_documents(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct row of the selected columns, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        if isinstance(value, dict):
            value = list(value.values())
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    return Counter(map(to_hashable, df.select(*columns).toArrow().to_pylist()))


def positions_to_spans(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    covered = set(positions)
    starts = sorted(pos for pos in covered if pos - 1 not in covered)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in covered if pos + 1 not in covered))
    )
