"""Corpus operators run with production settings on the tables in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.llm.decontamination import find_contamination
from tiergate.llm.jaccard_join import jaccard_join
from tiergate.llm.language import identify_languages, train_language_model
from tiergate.llm.licences import scan_licences
from tiergate.llm.packing import pack_sequences, explode_pieces
from tiergate.llm.quality import assess_quality, build_language_references
from tiergate.llm.secret_model import SecretModel, generate_labelled_samples
from tiergate.llm.sharding import interleave
from tiergate.llm.token_store import write_token_store
from tiergate.llm.tokenizing import resolve_tokenizer_path
from tiergate.llm.words import RaggedArray
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARDS = 40

# Bytes that each document takes up in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs).select("doc_id", "licences", "category", "sentence_ids")


def stored_tokens(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    path = destination or scratch_folder(spark, "tokens")
    stored = write_token_store(
        docs, path, resolve_tokenizer_path(TOKENIZER), END_ID
    ).documents()
    checksum = F.arrow_udf(_compute_checksums, "long")("token_ids")
    return stored.select("doc_id", "start", "n_tokens", checksum.alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document using the base rules and its distance from its language reference."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(docs, build_language_references(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "class_distance", "word_distance"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source."""
    sharded = interleave(read_table(spark, data_dir, "documents"), SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard threshold 0.9, 3-word shingles)."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join(docs, shingle_words=3, similarity=0.9).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences; return each piece's position and checksum."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact or edited copies of benchmark items in the documents, with their positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents for training and return each piece with its token ids and checksum."""
    pieces = explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(TOKENIZER), END_ID)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    id_arrays = RaggedArray.of_arrow(token_ids).split()
    return pa.array([zlib.crc32(ids.astype("<u4")) for ids in id_arrays], pa.int64())
