"""Test that results are unchanged after task failures and loss of shuffle output."""

import pytest
from pyspark import TaskContext

from tests.helpers import collect_row_counts
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.test_resilience import lose_shuffle_output
from tiergate.llm.jaccard_join import jaccard_join
from tiergate.llm.packing import pack_sequences, explode_pieces
from tiergate.llm.sharding import interleave
from tiergate.llm.token_store import write_token_store
from tiergate.sources.scratch import scratch_folder


def build_token_store_index(docs, vocabulary):
    return write_token_store(
        docs, scratch_folder(docs.sparkSession, "ids"), vocabulary, 1
    ).index()


JOBS = {
    "sharding": lambda docs, _: interleave(docs, 4),
    "packing": lambda docs, path: explode_pieces(
        pack_sequences(docs, path, 1, 64, pool_bytes=5000)
    ),
    "token store": lambda docs, path: build_token_store_index(docs, path).repartition(
        2, "doc_id"
    ),
    "join": lambda docs, _: jaccard_join(docs).components().repartition(2, "doc_id"),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_results_are_unchanged_after_task_retry_and_shuffle_loss(
    spark, vocabulary, job
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    rows = [
        (n, apply_random_edits(generate_text(60, n % 20), n % 3, n), "en", str(n % 3))
        for n in range(80)
    ]
    docs = documents(spark, rows)
    expected = collect_row_counts(job(docs, vocabulary))
    result = job(
        docs.repartition(3).mapInArrow(fail_first_attempt, docs.schema), vocabulary
    )
    assert collect_row_counts(result) == expected
    assert lose_shuffle_output(spark)
    assert collect_row_counts(result) == expected
