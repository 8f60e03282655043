"""Builders for small test corpora. All text, clean or corrupted, is synthetic."""

import random
import re

from pyspark.sql import functions as F

from crashlens.sources.tables import create_local_dataframe

SYLLABLES = "ka lo mi ne ru sa te vo wi zu bé çö ña dor fen gil".split()
SMALL_WORDS = "the a of and to in is with".split()

# Names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = [
    *"row row_id row_hash size count digest node spans kept range weight target queue".split(),
    *"label score margin verdict length offset start host shard shards blocks signatures".split(),
    "odd.name",
    "two words",
]


def words(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(SMALL_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def make_prose(seed, count=120):
    return " ".join(words(seed, count))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholder tokens."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"edit{position}"
    return " ".join(tokens)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "word"),
    (9005, make_prose("very long", 60_000)),
    (9006, make_prose("repeated row")),
    (9006, make_prose("repeated row")),
    (9007, make_prose("one id")),
    (9007, make_prose("two texts")),
    (None, make_prose("no id")),
    (None, None),
    (
        9008,
        "\x00nul\x00 😀 ǅİß\xa0 \u2028 x\r\ny\x0b\x0cz\x1c <|endoftext|>  \ufffd e\u0301 中文 ",
    ),
]


def documents(spark, rows):
    """Build a DataFrame from (id, text[, source]) rows, with extra columns to test name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_clashing_columns(
        create_local_dataframe(
            spark, padded_rows, "doc_id bigint, text string, source string"
        )
    )


def with_clashing_columns(df):
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("tags")
    )


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")
