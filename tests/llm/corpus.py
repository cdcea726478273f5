"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Common edge cases: null or empty text, unusual whitespace, and characters of every UTF-8 length.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  Two\tWORDS\n",
    "nul\x00inside and\x1cseparators\x85of\xa0other kinds",
    "İstanbul ΟΔΟΣ Straße é ́e 日本語のテキスト 🎁🎁 it's 12,5%",
    "<|endoftext|> stands in the text<|startoftext|>too",
)

# Names that operators use for output and temporary columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "rank",
        "score",
        "row",
        "slice",
        "total",
        "shard",
        "slot",
        "part",
        "pool",
        "word",
    ),
    *(
        "start",
        "kept",
        "n_words",
        "secrets",
        "licences",
        "category",
        "document",
        "item",
        "draw",
    ),
    *(
        "block",
        "lang_pred",
        "token_ids",
        "_result",
        "_place",
        "_turn",
        "_salt",
        "_language",
    ),
    *("_reference", "a.b", "with space"),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded = (
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    )
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in padded]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def untouched(result_df: DataFrame, *excluded_cols: str) -> bool:
    """Return whether all conflicting columns except ``excluded_cols`` are unchanged."""
    result_table = result_df.toArrow()
    cols_to_check = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in excluded_cols
    )
    return all(
        set(result_table[name].to_pylist()) == {"mine"} for name in cols_to_check
    )


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_words(
    count: int, seed: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, **options: str) -> str:
    return " ".join(generate_words(count, seed, **options))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "InArrow")
    )
