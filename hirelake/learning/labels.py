"""Join manual role labels to postings and evaluate the rule-based classifier against them."""

from pyspark.sql import DataFrame

from hirelake.functions.roles import ROLE_LABELS
from hirelake.functions.sqltext import literals, sql
from hirelake.operators.ranking import first_per_group


def with_label(postings: DataFrame, role_labels: DataFrame) -> DataFrame:
    """Add ``label_role``: the latest label with a known role, or null if there is none."""
    valid_labels = role_labels.filter(f"role IN ({literals(ROLE_LABELS)})")
    latest_labels = first_per_group(
        valid_labels, ["posting_id"], "labelled_at DESC, role"
    )
    labels = latest_labels.selectExpr("posting_id", "role AS label_role")
    return postings.join(labels, "posting_id", "left")


def role_rule_accuracy(labelled: DataFrame) -> DataFrame:
    """Compute per-role precision, recall and F1 of the assigned ``role`` on labelled postings."""
    return sql(
        """
        SELECT judged AS role, sum(IF(judged = label_role, n, 0)) AS n_labelled,
               sum(IF(judged = predicted, n, 0)) AS n_predicted,
               sum(IF(predicted = label_role, n, 0)) AS n_correct,
               try_divide(n_correct, n_predicted) AS precision,
               try_divide(n_correct, n_labelled) AS recall,
               2 * n_correct / (n_labelled + n_predicted) AS f1
        FROM (SELECT role AS predicted, label_role, count(*) AS n
              FROM $labelled WHERE label_role IS NOT NULL GROUP BY ALL)
        LATERAL VIEW explode(array_distinct(array(predicted, label_role))) AS judged
        GROUP BY judged
        """,
        labelled=labelled,
    )
