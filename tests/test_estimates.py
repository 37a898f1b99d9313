"""Validate approximations and models against exact results, brute force or held-out data."""

import math

import numpy as np
import pandas as pd
import pytest

from hirelake.functions.roles import ROLES
from hirelake.learning import clusters, labels, prototypes, role_model, salary_model
from hirelake.plans import models, salaries, skills
from hirelake.session import materialize
from tests.support import assert_tables_equal, run_reference_query, rows


@pytest.fixture(scope="module")
def large_folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(params=["large_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def postings(folder):
    query = "SELECT posting_id, role, skill_list, ai_inflected, monthly_point FROM refined_postings"
    return run_reference_query(folder, query).to_pandas().set_index("posting_id")


@pytest.fixture(scope="module")
def refined(odd):
    return materialize(odd.refined())


def get_sorted_salaries(postings, role, ai_inflected):
    group = postings[(postings.role == role) & (postings.ai_inflected == ai_inflected)]
    return np.sort(group.monthly_point.dropna())


def build_posting_vectors(postings, posting_ids):
    skill_indicators = [
        dict.fromkeys(skill_ids, 1.0) for skill_ids in postings.skill_list[posting_ids]
    ]
    return pd.DataFrame(skill_indicators).fillna(0).to_numpy()


def test_salary_quantile_rank_error_is_within_one_percent(spark, folder, postings):
    result = salaries.approx_salary_quantiles(spark, folder).collect()
    assert sum(row.n_salary_known for row in result) == postings.monthly_point.count()
    for row in result:
        values = get_sorted_salaries(postings, row.role, row.group == "ai_inflected")
        for percentile in (10, 25, 50, 75, 90):
            min_rank = max(math.floor((percentile - 1) / 100 * len(values)), 1)
            max_rank = min(
                math.ceil((percentile + 1) / 100 * len(values)) + 1, len(values)
            )
            assert values[min_rank - 1] <= row[f"p{percentile}"] <= values[max_rank - 1]


def test_skill_reach_approximates_exact_distinct_counts(spark, folder):
    exact_counts = run_reference_query(
        folder,
        r"""
        SELECT skill_id, period, count(*), count(DISTINCT posting_id),
            count(DISTINCT nullif(trim(regexp_replace(lower(company), '[\s\pZ]+', ' ', 'g')), ''))
        FROM refined_records, unnest(skill_list) s(skill_id),
            unnest([coalesce(strftime(month, '%Y-%m'), 'unknown'), 'all']) p(period)
        GROUP BY ALL
        """,
    )
    approx_counts_df = skills.approx_skill_reach(spark, folder)
    for actual, expected in zip(
        rows(approx_counts_df), rows(exact_counts), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_premium_confidence_interval_matches_bootstrap(spark, folder, postings):
    result_df = salaries.premium_confidence(spark, folder)
    expected = run_reference_query(
        folder, "SELECT role, ai_n, non_ai_n, premium_pct FROM premium_comparison"
    )
    assert_tables_equal(result_df.select(expected.column_names), expected)
    assert_tables_equal(result_df, salaries.premium_confidence(spark, folder))
    rng = np.random.default_rng(0)
    for row in result_df.collect():
        if min(row.ai_n, row.non_ai_n) < 8 or row.premium_pct is None:
            assert (row.ci_low, row.ci_high, row.within_noise) == (None, None, None)
            continue
        salary_groups = (
            get_sorted_salaries(postings, row.role, is_ai) for is_ai in (True, False)
        )
        ai, non_ai = (
            np.median(rng.choice(group, (20_000, len(group))), axis=1)
            for group in salary_groups
        )
        premiums = (ai - non_ai)[non_ai > 0] / non_ai[non_ai > 0] * 100
        bounds = np.percentile(premiums, [0.5, 5, 95, 99.5])
        assert bounds[0] <= row.ci_low <= bounds[1]
        assert bounds[2] <= row.ci_high <= bounds[3]
        assert row.within_noise == (row.ci_low <= 0 <= row.ci_high)


def test_refined_prototypes_match_brute_force(spark, folder, postings):
    result = models.refine_role_prototypes(spark, folder).toPandas()
    initial_roles = postings.role[postings.role != "other"]
    assert dict(zip(result.posting_id, result.start_role)) == dict(initial_roles)
    vectors, assignments = (
        build_posting_vectors(postings, result.posting_id),
        result.start_role.to_numpy(),
    )
    for _ in range(10):
        active_roles = [role for role in ROLES if role in assignments]
        centroids = np.array(
            [vectors[assignments == role].mean(axis=0) for role in active_roles]
        )
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        min_distances = distances.min(axis=1)
        assignments = np.array(active_roles)[
            (distances <= min_distances[:, None] + 1e-9).argmax(axis=1)
        ]
    assert list(result.final_role) == list(assignments)
    assert result.distance.to_numpy() == pytest.approx(min_distances)


def test_clusters_reduce_variance_and_report_centroid_distances(
    spark, folder, postings
):
    result = models.discover_skill_clusters(spark, folder).toPandas()
    assert sorted(result.posting_id) == sorted(
        postings.index[postings.skill_list.map(len) > 0]
    )
    assert result.cluster_id.between(0, 11).all()
    vectors = build_posting_vectors(postings, result.posting_id)
    centroids = (
        pd.DataFrame(vectors).groupby(result.cluster_id).transform("mean").to_numpy()
    )
    assert result.distance.to_numpy() == pytest.approx(
        ((vectors - centroids) ** 2).sum(axis=1)
    )
    assert result.distance.sum() <= 0.82 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_rare_skill_sets_form_separate_clusters(spark, rules):
    skill_ids = ", ".join(f"'{skill.skill_id}'" for skill in rules.skills)
    skill_expr = f"array({skill_ids})[IF(id < {len(rules.skills)}, id, 0)] AS skill_id"
    postings_df = spark.range(100_000).selectExpr(
        "string(id) AS posting_id",
        "'other' AS role",
        f"array(struct({skill_expr})) AS skills",
    )
    members_df, _ = clusters.discover_clusters(postings_df, rules)
    summary_df = members_df.selectExpr("count(DISTINCT cluster_id)", "sum(distance)")
    assert rows(summary_df) == [(len(rules.skills), 0)]


def test_cluster_profiles_match_member_skill_shares(refined, rules):
    members_df, profiles_df = clusters.discover_clusters(refined, rules)
    member_skills_df = members_df.join(
        refined.selectExpr("posting_id", "inline(skills)"), "posting_id"
    )
    sizes_df = (
        members_df.groupBy("cluster_id").count().toDF("cluster_id", "cluster_size")
    )
    skill_counts_df = (
        member_skills_df.groupBy("cluster_id", "skill_id")
        .count()
        .join(sizes_df, "cluster_id")
    )
    columns = (
        "cluster_id",
        "cluster_size",
        "skill_id",
        "count / cluster_size AS share",
    )
    assert_tables_equal(profiles_df, skill_counts_df.selectExpr(*columns))


def test_initial_prototypes_equal_role_skill_shares(refined, rules, odd_folder):
    _, weights_df = prototypes.refine_prototypes(refined, rules, max_passes=1)
    shares_query = "SELECT role, skill_id, pct_of_role AS weight FROM role_skill_demand"
    assert_tables_equal(
        weights_df,
        run_reference_query(odd_folder, f"{shares_query} WHERE role <> 'other'"),
    )


def test_clusters_do_not_depend_on_partitioning(refined, rules):
    results = [
        clusters.discover_clusters(refined.repartition(n), rules) for n in (1, 5)
    ]
    for single_partition_df, multi_partition_df in zip(*results):
        assert rows(single_partition_df) == rows(multi_partition_df)


def test_imputed_salaries_beat_median_baseline_on_held_out_postings(
    spark, large_folder
):
    result = models.impute_salaries(spark, large_folder).toPandas()
    assert result.predicted_monthly.between(20_000, 500_000).all()
    stated_salaries = result.stated_monthly.dropna()
    mae = (result.predicted_monthly - stated_salaries).abs().mean()
    assert mae <= 0.9 * (stated_salaries - stated_salaries.median()).abs().mean()


def test_rare_feature_affects_salary_predictions(spark, refined):
    template_df = refined.limit(1).drop("posting_id", "title", "salary")
    postings_df = template_df.selectExpr(
        "*", "explode(sequence(1, 30000)) AS n"
    ).selectExpr(
        "*",
        "string(n) AS posting_id",
        "IF(n <= 30, 'rare', 'common' || n % 600) AS title",
        "struct(CASE WHEN n <= 2 THEN NULL WHEN n <= 30 THEN 2e5 ELSE 4e4 + n % 7 * 5e3 END"
        " AS monthly_point) AS salary",
    )
    imputed_df = salary_model.impute_salaries(postings_df).where(
        "stated_monthly IS NULL"
    )
    assert min(rows(imputed_df, "predicted_monthly"))[0] > 80_000


def test_salary_imputation_has_no_target_leakage(refined):
    def predict_with_salary(salary):
        override_expr = f"IF(posting_id = '104:hot', {salary}, salary.monthly_point) AS monthly_point"
        postings_df = refined.selectExpr(
            "* EXCEPT (salary)", f"struct({override_expr}) AS salary"
        )
        return dict(
            rows(
                salary_model.impute_salaries(postings_df),
                "posting_id",
                "predicted_monthly",
            )
        )

    with_null_salary = predict_with_salary("NULL")
    with_high_salary = predict_with_salary(500_000)
    assert with_null_salary["104:hot"] == with_high_salary["104:hot"]
    assert with_null_salary != with_high_salary


def test_role_model_beats_majority_baseline_on_held_out_labels(spark, large_folder):
    result = models.learn_role_classifier(spark, large_folder).toPandas()
    assert result.confidence.between(0, 1, inclusive="right").all()
    labelled = result.dropna()
    assert set(result.predicted_role) <= set(labelled.label_role)
    baseline_accuracy = labelled.label_role.value_counts(normalize=True).max()
    assert (
        labelled.predicted_role == labelled.label_role
    ).mean() >= baseline_accuracy + 0.4


def test_leave_one_out_prediction_matches_retraining(odd, refined):
    labelled_df = labels.with_label(refined, odd.table("role_labels"))
    examples_df = role_model.with_features(labelled_df).select(
        "posting_id", "label_role", "features"
    )
    examples_df = materialize(examples_df)
    is_held_out = f"posting_id = '{rows(examples_df.dropna(), 'posting_id')[0][0]}'"
    leave_one_out_df = role_model.predict(
        role_model.train(examples_df), examples_df.where(is_held_out)
    )
    expected_df = role_model.predict(
        role_model.train(examples_df.where(f"NOT {is_held_out}")),
        examples_df.where(is_held_out).drop("label_role"),
    )
    assert_tables_equal(leave_one_out_df.drop("label_role"), expected_df)


def test_predictions_are_null_without_labels(refined):
    examples_df = role_model.with_features(refined).selectExpr(
        "posting_id", "string(NULL) AS label_role", "features"
    )
    predictions_df = role_model.predict(role_model.train(examples_df), examples_df)
    assert (
        rows(predictions_df, "predicted_role", "confidence")
        == [(None, None)] * refined.count()
    )
