"""Small synthetic corpora of random words, including the edge cases found in real corpora."""

import random
from collections import Counter

import pyarrow as pa

# Column names that the operators use themselves, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "row key part place number offset size shard slot kept matches n_words line host block home start content "
    "content_key removed_spans node digest original licenses _fields _findings _key _salt a.b"
).split()


def random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aéiouknstm")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def edit_words(text: str, *positions: int, mark: str = "x") -> str:
    words = text.split(" ")
    return " ".join(
        word + mark if i in positions else word for i, word in enumerate(words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, null and duplicate IDs, and exact duplicates."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c ", "a"),
        (9004, "no\u00a0break\u2003here 😀 İß \x00 end", "b"),
        (9005, random_text(9005, 40_000), "b"),
        (9006, random_text(9006, 90), "a"),
        (9006, random_text(9006, 90), "a"),
        (9007, random_text(9007, 70), "a"),
        (9007, random_text(9008, 60), None),
        (None, random_text(9009, 80), "b"),
        (None, None, None),
    ]


def documents(spark, rows, clashing: bool = False):
    """Create a three-partition DataFrame from tuples of ``doc_id``, ``text`` and optionally ``source``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else "a" for row in rows], pa.string()
        ),
    }
    extra_columns = (
        {name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS}
        if clashing
        else {}
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def count_rows(df, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def assert_columns_preserved(result, added_columns: set[str]) -> None:
    """Assert that each colliding column appears once and is unchanged, unless the operator adds one of that name."""
    assert len(result.columns) == len(set(result.columns))
    row = result.first()
    assert {
        name for name in COLLIDING_COLUMNS if row[name] != name
    } == added_columns & set(COLLIDING_COLUMNS)
