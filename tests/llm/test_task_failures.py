"""Multi-stage operators return the same rows when their tasks fail midway and are retried."""

import pytest

from cohortframe.llm.backoff import score_by_backoff
from cohortframe.llm.simhash import near_duplicate_groups
from cohortframe.llm.suffix_trees import remove_repeats
from tests.llm.corpora import collect_sorted_by_id, documents
from tests.llm.test_suffix_trees import generate_overlapping_texts
from tests.test_task_failures import inject_first_attempt_failure


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, remove_repeats, score_by_backoff]
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = documents(spark, generate_overlapping_texts(0))
    assert collect_sorted_by_id(
        operator(inject_first_attempt_failure(docs))
    ) == collect_sorted_by_id(operator(docs))
