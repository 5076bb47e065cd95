import re

import pytest

from sessioncast.llm import queries
from tests.support import assert_rows, simulate_executor_loss, physical_plan


@pytest.mark.parametrize(
    "job",
    [
        queries.embedding_duplicates,
        queries.packed_pieces,
        queries.stored_tokens,
        queries.url_verdicts,
        queries.simhash_duplicates,
        queries.document_shards,
    ],
)
def test_shuffle_dependent_results_survive_executor_loss(
    spark, small_sample, as_on_a_cluster, job
):
    result_df = job(spark, small_sample)
    expected = result_df.collect()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)
