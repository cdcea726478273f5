"""Pack documents into training sequences with best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and one remainder.
Pieces are then assigned, longest first, to the open bin (sequence) they fit most tightly (Ding et
al., "Fewer truncations improve language modeling", 2024).

Bin packing is sequential, so documents are hash-partitioned into pools of a few thousand that are
packed independently. Each pool is a representative sample of document lengths and wastes less than
one extra window compared with a single global pass. The result does not depend on how the input is
partitioned.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiergate.llm.execution import select_id_and_text
from tiergate.llm.tokenizing import Encoder, broadcast_encoder
from tiergate.settings import shuffle_partitions

ID_BYTES = 4

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SEQUENCES_PER_BATCH = 256

# Fixed per-document overhead used to size pools, so that tiny documents also count towards them.
_DOCUMENT_BYTES = 100


class FreeCapacityTree:
    """Segment tree of open bins, with one leaf per free capacity value.

    Each node stores the maximum free capacity of any bin in its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, window: int, free_capacity: int) -> None:
        if free_capacity:
            self._with_room.setdefault(free_capacity, []).append(window)
            self._refresh(free_capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``; return its index and free capacity, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_capacity = node - self._leaves
        bin_index = self._with_room[free_capacity].pop()
        self._refresh(free_capacity)
        return bin_index, free_capacity

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._most_room[node] = free_capacity if self._with_room[free_capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin.

    Lengths must be between 1 and ``capacity``. Items of equal length keep their input order.
    """
    bins: list[list[int]] = []
    open_bins = FreeCapacityTree(capacity)
    for item_index in sorted(
        range(len(lengths)), key=lengths.__getitem__, reverse=True
    ):
        bin_index, free_capacity = open_bins.take_tightest(lengths[item_index]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        open_bins.add(bin_index, free_capacity - lengths[item_index])
    return bins


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 2048,
    pad_id: int = 0,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and pack all token IDs into sequences.

    Each output row has a ``sequence_id`` (unique but not consecutive), ``n_tokens`` (excluding
    padding), ``token_ids`` (``window`` little-endian uint32 values) and its ``pieces`` in order. A
    pool holds about ``pool_bytes`` of text, and its task needs a few times that much memory.

    A null or empty text is packed as just the EOS token. Every row is packed, even if its ID is
    null or duplicated. Pieces of equal length are ordered by ``doc_id``. Empty input produces no
    sequences.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)
    texts_df = select_id_and_text(docs)
    doc_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _DOCUMENT_BYTES
    )
    n_pools = ceil((texts_df.agg(F.sum(doc_bytes)).first()[0] or 1) / pool_bytes)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << 32
        for pieces in _batch_pieces(
            _split_into_pieces(encoder.value, batches, window), 2 * pool_bytes
        ):
            pieces.sort(key=lambda piece: (piece.doc_id is None, piece))
            bins = best_fit_decreasing([piece.length() for piece in pieces], window)
            for batch_start in range(0, len(bins), _SEQUENCES_PER_BATCH):
                batch_bins = bins[batch_start : batch_start + _SEQUENCES_PER_BATCH]
                rows = [
                    _build_sequence(
                        sequence_id, [pieces[i] for i in piece_indices], window, pad_id
                    )
                    for sequence_id, piece_indices in enumerate(
                        batch_bins, next_id + batch_start
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
            next_id += len(bins)

    # Assign pools to partitions round-robin; hash partitioning so few keys would cause skew.
    pool_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools)).cast("int")
    n_partitions = min(n_pools, shuffle_partitions(docs.sparkSession))
    partitioned_df = texts_df.withColumn("pool", pool_id).repartitionById(
        n_partitions, "pool"
    )
    return partitioned_df.groupBy("pool").applyInArrow(
        pack_pool, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``token_ids``.

    ``start`` is the piece's token offset in its document, and ``offset`` that in its sequence.
    """
    pieces_df = sequences_df.select("sequence_id", "token_ids", F.inline("pieces"))
    byte_offset, byte_length = (
        ID_BYTES * F.col(name).cast("int") for name in ("offset", "length")
    )
    piece_token_ids = F.substring("token_ids", byte_offset + 1, byte_length).alias(
        "token_ids"
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_token_ids,
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def length(self) -> int:
        return len(self.ids) // ID_BYTES


def _split_into_pieces(
    encoder: Encoder, batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[_Piece]:
    for chunk, encoded in encoder.encode(batches):
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), encoded.split(), strict=True
        ):
            for start in range(0, len(token_ids), window):
                token_bytes = token_ids[start : start + window].astype("<u4").tobytes()
                yield _Piece(doc_id, start, len(token_ids), token_bytes)


def _batch_pieces(
    pieces: Iterable[_Piece], flush_threshold: int
) -> Iterator[list[_Piece]]:
    """Yield a pool as one batch, or several if duplicate rows or a huge text make it oversized."""
    batch, batch_size = [], 0
    for piece in pieces:
        batch.append(piece)
        batch_size += piece.length() + _DOCUMENT_BYTES * (piece.start == 0)
        if batch_size >= flush_threshold:
            yield batch
            batch, batch_size = [], 0
    yield batch


def _build_sequence(
    sequence_id: int, pieces: list[_Piece], window: int, pad_id: int
) -> dict:
    piece_metadata, n_tokens = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length(), piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length()
    padding = np.full(window - n_tokens, pad_id, "<u4").tobytes()
    token_ids = b"".join(piece.ids for piece in pieces) + padding
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_ids": token_ids,
        "pieces": piece_metadata,
    }
