"""Tests for the physical plans executed by the corpus queries."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from emberline.llm.__main__ import get_queries
from tests.support import recorded_plans


@pytest.fixture(scope="module")
def plans(spark, sample):
    def run_query(name: str) -> None:
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(name)
        get_queries()[name](spark, sample.folder).collect()

    with recorded_plans(spark) as plans_by_tag, ThreadPoolExecutor(5) as pool:
        list(pool.map(run_query, get_queries()))
    return {name: "".join(plans_by_tag[name]) for name in get_queries()}


@pytest.mark.parametrize("name", get_queries())
def test_no_cross_joins_or_row_at_a_time_udfs(plans, name):
    assert plans[name] and not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans[name]
    )


def test_containment_search_runs_entirely_in_jvm(plans):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", plans["contaminated_documents"]
    )


@pytest.mark.parametrize(
    "name",
    ["document_languages", "page_articles", "encoded_documents", "stored_tokens"],
)
def test_arrow_udf_is_evaluated_once(plans, name):
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plans[name])) == 1
