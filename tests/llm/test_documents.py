from collections import Counter

import pytest

from hirelake.llm.documents import filter_by_id
from hirelake.operators.skew import BROADCAST_ROWS_SETTING
from tests.llm.made_up import documents, with_conflicting_columns
from tests.support import rows, shuffled_rows


@pytest.mark.parametrize("keep", [True, False])
def test_filter_by_id_is_exact_regardless_of_id_count(either_spark, keep):
    doc_ids = [*range(-500, 500), 3, 4, None, None]
    filter_ids = {*range(-600, 600, 3)}
    docs = with_conflicting_columns(
        documents(either_spark, ((n, "text") for n in doc_ids))
    )
    int_ids_df = either_spark.createDataFrame(
        [(n,) for n in [*filter_ids, 3, None]], "doc_id int"
    )
    filtered = filter_by_id(docs, int_ids_df, keep)
    assert filtered.columns == docs.columns
    assert Counter(rows(filtered, "doc_id")) == Counter(
        (n,) for n in doc_ids if (n in filter_ids) == keep
    )


def test_id_list_above_broadcast_limit_does_not_shuffle_corpus(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(10_000).selectExpr("id AS doc_id", "string(id) AS text")
    filtered = filter_by_id(docs, docs.filter("doc_id < 50"), keep=False)
    with shuffled_rows(session) as shuffle_counts:
        assert len(rows(filtered)) == 9_950
    assert 100 <= sum(shuffle_counts) < 500
