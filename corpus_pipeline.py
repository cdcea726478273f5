"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns. Every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.functions.names import unique_column_name
from tiergate.llm.decontamination import drop_contaminated
from tiergate.llm.jaccard_join import drop_near_duplicates
from tiergate.llm.language import filter_by_language_score, train_language_model
from tiergate.llm.queries import packed_pieces
from tiergate.llm.secret_model import SecretModel, generate_labelled_samples
from tiergate.llm.secret_scan import SecretScanner, redact_secrets
from tiergate.session import build_session
from tiergate.sources.scratch import scratch_folder, temporary_scratch
from tiergate.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages in ``lang``.

    Texts that are null or contain no letters are dropped. Filtering uses the model score,
    regardless of a document's own label or whether it has one.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with the same id are deduplicated. Rows with a null id or no words are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item; null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted rows only."""
    scanner = SecretScanner(SecretModel.train(generate_labelled_samples(docs)))
    raw_col = unique_column_name("_original", docs)
    redacted_df = redact_secrets(docs.withColumn(raw_col, F.col("text")), scanner)
    n_chars = F.when(F.col("text") != F.col(raw_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(raw_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece with its token ids; null text yields only the EOS token."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch_folder(spark, name)}/rows"
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus")
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
