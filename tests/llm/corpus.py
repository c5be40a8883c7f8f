"""Small test corpora. All texts are synthetic."""

import random
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.operators.reports import create_local_table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "version block bucket cell salt key hash word line lines start end content digest score grade item seed spans "
    "shingles n_shingles label root original vector shard batch offset ids n term bundle stage part partition path"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Ünï ✓ 😀",
    "\0",
    "a" * 5000,
    "tab\tand\x0bfeed\r\n",
]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame of (``doc_id``, ``text``) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_table(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(rng, count, alphabet))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def query_duckdb(folder: str, tables: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return sorted(connection.execute(sql).fetchall())
