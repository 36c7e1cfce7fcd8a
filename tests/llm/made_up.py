"""Synthetic text and DataFrame generators for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowlens.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "n",
    "group",
    "copies",
    "score",
    "n_words",
    "matches",
    "_slice",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 -- 6",
    "Éclair İstanbul  straße  ẞ\u0085 x",
    "日本語のテキスト　 😀 é \x00 \x1c end\n\n",
    "it's <|endoftext|> we 'll  \n go\r\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for position in sorted(rng.sample(range(len(tokens)), n_edits), reverse=True):
        new_token = generate_text((seed, position), 1, "uvwxyz")
        tokens[position : position + 1] = rng.choice(
            [[new_token], [], [new_token, tokens[position]]]
        )
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding conflicting columns."""
    df = create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    ).coalesce(n_partitions)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
