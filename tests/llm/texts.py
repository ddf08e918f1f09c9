"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tipmeter.runtime.scratch import create_literal_df

SYLLABLES = "ka lo mi ne ru sa te vo an ël be do fi gu".split()


def random_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{random_text(rng, 1)}"
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return create_literal_df(spark, records, struct)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}
