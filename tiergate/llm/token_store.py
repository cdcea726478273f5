"""Store token ids as Parquet list columns, laid out for selective reads.

A store has two tables. ``tokens`` has one row per document, in ascending ``doc_id`` order within
and across files. ``parts`` has one row per file with its starting token offset, which gives global
positions without a second pass over the ids. It is written last, so it marks the store as complete.

Row groups and pages are small and indexed, so reading a few documents decodes only a few pages.
Reading counts and positions never scans the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiergate.llm.execution import select_id_and_text
from tiergate.llm.tokenizing import Encoder, broadcast_encoder

_TOKENS_SCHEMA = (
    "part int, doc_id long, start_in_part long, n_tokens long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long, part_tokens long, longest long"


@dataclass(frozen=True)
class TokenStoreLayout:
    """Parquet encoding and sizing. Use ``dictionary`` for text and ``delta`` for ordered ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        # Version 2 pages delta-encode every integer column that has no dictionary.
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store created by ``write_token_store``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the row group statistics and the page index.
        """
        return self._positioned(self._table("tokens", _TOKENS_SCHEMA))

    def index(self) -> DataFrame:
        """Return document offsets and token counts without reading the ``token_ids`` column."""
        return self.documents().drop("token_ids")

    def span(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``token_ids`` for the token range ``[start, stop)``."""
        overlapping = self._table("parts", _PARTS_SCHEMA).filter(
            (F.col("part_start") < stop)
            & (F.col("part_start") + F.col("part_tokens") > start)
        )
        min_max_aggs = (
            agg(name) for agg in (F.min, F.max) for name in ("part", "part_start")
        )
        bounds = overlapping.agg(*min_max_aggs, F.max("longest")).fillna(-1)
        first_part, first_start, last_part, last_start, max_doc_tokens = bounds.first()
        # Use simple range predicates on stored columns so the page index can skip to the span.
        part = F.col("part")
        offset = F.col("start_in_part")
        candidates = self._table("tokens", _TOKENS_SCHEMA).filter(
            part.between(first_part, last_part)
            & ((part > first_part) | (offset > start - first_start - max_doc_tokens))
            & ((part < last_part) | (offset < stop - last_start))
        )
        low = F.greatest("start", F.lit(start))
        high = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "token_ids",
            (low - F.col("start") + 1).cast("int"),
            (high - low).cast("int"),
        )
        docs_in_span = self._positioned(candidates).filter(low < high)
        return docs_in_span.select("doc_id", low.alias("start"), ids.alias("token_ids"))

    def _positioned(self, tokens: DataFrame) -> DataFrame:
        start = (F.col("part_start") + F.col("start_in_part")).alias("start")
        joined = tokens.join(self._table("parts", _PARTS_SCHEMA), "part")
        return joined.select("doc_id", start, "n_tokens", "token_ids")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new store at ``path``.

    A null or empty text is stored as ``end_id`` alone, and a very long text as a single list. Every
    row is stored: null document ids sort first, and rows with the same id are ordered by text.
    Empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    ordered = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    tokens = ordered.mapInArrow(
        lambda batches: _encode_part(encoder.value, batches), _TOKENS_SCHEMA
    )
    tokens.write.options(**options).parquet(f"{path}/tokens")

    written = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    part_stats = written.groupBy("part").agg(
        F.sum("n_tokens").alias("part_tokens"), F.max("n_tokens").alias("longest")
    )
    # This unpartitioned window processes only one row per file.
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    part_stats.withColumn("part_start", part_start).write.parquet(f"{path}/parts")
    return TokenStore(spark, path)


def _encode_part(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for chunk, ids in encoder.encode(batches):
        yield pa.record_batch(
            {
                "part": chunk["part"],
                "doc_id": chunk["doc_id"],
                "start_in_part": token_offset + ids.offsets[:-1],
                "n_tokens": ids.lengths(),
                "token_ids": ids.to_arrow(),
            }
        )
        token_offset += len(ids.values)
