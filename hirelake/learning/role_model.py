"""A naive Bayes role classifier over skills and title terms.

The model is a table of counts, so exact leave-one-out prediction only requires subtracting a
labelled posting's own counts before scoring it. A library model would need refitting.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hirelake.functions.roles import ROLE_LABELS
from hirelake.functions.sqltext import listed, literals, sql
from hirelake.learning import features

# Number of feature hash buckets, which bounds the size of the broadcast model.
NUM_HASHED_FEATURES = 2**18
SMOOTHING = 0.5

# Every posting has this feature, so its counts are the class sizes.
_PRIOR_FEATURE_ID = -1


def with_features(postings: DataFrame) -> DataFrame:
    """Add the hashed ``features`` column used by ``train`` and ``predict``."""
    feature_names = f"concat({features.SKILLS}, {features.TITLE_TERMS})"
    feature_ids = (
        f"transform({feature_names}, name -> pmod(hash(name), {NUM_HASHED_FEATURES}))"
    )
    return postings.selectExpr(
        "*", f"array_union(array({_PRIOR_FEATURE_ID}), {feature_ids}) AS features"
    )


def train(examples: DataFrame) -> DataFrame:
    """Count labelled postings per ``feature``, with one count column for each ``label_role``."""
    counts = listed(
        *(f"count_if(label_role = '{role}') AS {role}" for role in ROLE_LABELS)
    )
    return sql(
        f"""
        SELECT feature, {counts}
        FROM $examples LATERAL VIEW explode(features) AS feature
        WHERE label_role IS NOT NULL GROUP BY feature
        """,
        examples=examples,
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with ``predicted_role`` and ``confidence``.

    The remaining columns must form a unique key. If present, ``label_role`` must match the training
    labels, because each posting's own counts are excluded from its prediction. Unseen postings do
    not need this column.
    """
    key_columns = [name for name in examples.columns if name != "features"]
    label = "label_role" if "label_role" in key_columns else "string(NULL)"
    sums = (f"coalesce(sum({role}), 0) AS {role}" for role in ROLE_LABELS)
    totals = (
        model.filter(f"feature <> {_PRIOR_FEATURE_ID}")
        .selectExpr("count(*) AS n_slots", *sums)
        .first()
    )
    has_support = f"feature <> {_PRIOR_FEATURE_ID} AND {' + '.join(ROLE_LABELS)} > int({label} IS NOT NULL)"

    def log_score_expr(role: str) -> str:
        own_count = f"int({label} <=> '{role}')"
        denominator = (
            f"{totals[role] + SMOOTHING * totals.n_slots}D - {own_count} * n_features"
        )
        log_likelihood = f"sum(IF({has_support}, ln({role} - {own_count} + {SMOOTHING}D) - ln({denominator}), 0))"
        return f"ln(max(IF(feature = {_PRIOR_FEATURE_ID}, {role} - {own_count}, 0))) + {log_likelihood}"

    return sql(
        f"""
        SELECT {listed(*key_columns)},
               get(array({literals(ROLE_LABELS)}), int(array_position(odds, array_max(odds))) - 1)
                   AS predicted_role,
               round(try_divide(1, aggregate(array_compact(odds), 0D,
                                             (total, x) -> total + exp(x - array_max(odds)))), 9)
                   AS confidence
        FROM (SELECT {listed(*key_columns)}, array({listed(*map(log_score_expr, ROLE_LABELS))}) AS odds
              FROM (SELECT *, size(features) - 1 AS n_features, explode(features) AS feature
                    FROM $examples)
              LEFT JOIN $model USING (feature)
              GROUP BY {listed(*key_columns)})
        """,
        examples=examples,
        model=broadcast(model),
    )
