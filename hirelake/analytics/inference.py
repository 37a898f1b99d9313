"""Bootstrap confidence intervals and seniority-adjusted estimates of the AI salary premium."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hirelake.analytics.marts import salary_tally
from hirelake.analytics.premium import MIN_SAMPLE, pivot_premium_by_role
from hirelake.functions.roles import is_reported
from hirelake.functions.salary import is_plausible, percent_above
from hirelake.functions.seniority import MAX_EXPERIENCE_YEARS
from hirelake.functions.sqltext import sql
from hirelake.operators.quantiles import (
    compute_medians_from_ranked,
    lookup_values_by_rank,
    with_ranks,
)
from hirelake.session import materialize

_GROUP_KEYS = ["role", "ai_inflected"]


def premium_confidence(refined: DataFrame, n_resamples: int = 2000) -> DataFrame:
    """Compute each reported role's premium with a 95% percentile bootstrap confidence interval."""
    ranked = with_ranks(salary_tally(refined), _GROUP_KEYS)
    group_stats = materialize(compute_medians_from_ranked(ranked, _GROUP_KEYS))
    median_ranks = _bootstrap_median_ranks(
        group_stats.where(f"n_known >= {MIN_SAMPLE}"), n_resamples
    )
    ai_median, non_ai_median = (
        f"avg(IF({condition}, value, NULL))"
        for condition in ("ai_inflected", "NOT ai_inflected")
    )
    return sql(
        f"""
        WITH resamples AS (
            SELECT role, {percent_above(ai_median, non_ai_median)} AS premium FROM $middles GROUP BY role, draw
        ), intervals AS (
            SELECT role,
                   percentile_disc(0.025) WITHIN GROUP (ORDER BY premium) AS ci_low,
                   percentile_disc(0.975) WITHIN GROUP (ORDER BY premium) AS ci_high
            FROM resamples GROUP BY role
        )
        SELECT roles.role, ai_n, non_ai_n, premium_pct, ci_low, ci_high,
               ci_low <= 0 AND ci_high >= 0 AS within_noise
        FROM $roles roles
        LEFT JOIN intervals ON roles.role = intervals.role AND premium_pct IS NOT NULL
        """,
        middles=lookup_values_by_rank(median_ranks, ranked, _GROUP_KEYS),
        roles=pivot_premium_by_role(group_stats),
    )


def adjusted_ai_premium(refined: DataFrame) -> DataFrame:
    """Fit an OLS regression of log salary on the AI flag and years of seniority for each role.

    With one binary regressor the fit is two parallel lines, so it can be computed from each group's
    means and co-moments. It is unique if both groups exist and seniority varies in at least one.
    """
    return sql(
        f"""
        WITH postings AS (
            SELECT role, ai_inflected, seniority_years AS years, salary.monthly_point AS pay
            FROM $refined
        ), sides AS (
            SELECT role, ai_inflected, count(*) AS n, max(years) > min(years) AS varies,
                   named_struct('years', avg(years), 'log_pay', avg(ln(pay))) AS mean,
                   regr_sxx(ln(pay), years) AS sxx, regr_sxy(ln(pay), years) AS sxy
            FROM postings
            WHERE years <= {MAX_EXPERIENCE_YEARS} AND {is_plausible("pay")} AND {is_reported("role")}
            GROUP BY role, ai_inflected
        ), fits AS (
            SELECT role, sum(n) AS n, sum(IF(ai_inflected, n, 0)) AS n_ai,
                   max_by(mean, ai_inflected) AS ai, min_by(mean, ai_inflected) AS non_ai,
                   IF(sum(n) >= {MIN_SAMPLE} AND count(*) = 2 AND any(varies),
                      try_divide(sum(sxy), sum(sxx)), NULL) AS slope
            FROM sides GROUP BY role
        )
        SELECT role, n, n_ai, non_ai.log_pay - slope * non_ai.years AS intercept,
               ai.log_pay - slope * ai.years - intercept AS ai_coef, slope AS seniority_coef,
               100 * expm1(ai_coef) AS adjusted_premium_pct
        FROM fits
        """,
        refined=refined,
    )


def _bootstrap_median_ranks(group_stats: DataFrame, n_resamples: int) -> DataFrame:
    """Sample the original ranks of the two middle values for each group and bootstrap resample.

    Order statistics are sampled directly instead of resampling rows. The k-th smallest of n uniform
    values is Beta(k, n + 1 - k), and the next lies a Beta(1, n - k) fraction of the way from there
    to 1, so the cost per resample is independent of n.
    """

    def sample_ranks(group_pdf: pd.DataFrame) -> pd.DataFrame:
        role, ai_inflected, n = group_pdf.iloc[0]
        rng = np.random.default_rng([zlib.crc32(role.encode()), int(ai_inflected)])
        k = (n + 1) // 2
        lower = rng.beta(k, n + 1 - k, n_resamples)
        upper = (
            lower if n % 2 else lower + (1 - lower) * rng.beta(1, n - k, n_resamples)
        )
        ranks = np.ceil(np.concatenate([lower, upper]) * n).clip(1, n).astype("int64")
        ranks_pdf = pd.DataFrame(
            {"draw": np.tile(np.arange(n_resamples), 2), "rank": ranks}
        )
        return ranks_pdf.assign(role=role, ai_inflected=ai_inflected, n_known=n)

    sample_sizes = group_stats.select(*_GROUP_KEYS, "n_known").groupBy(*_GROUP_KEYS)
    return sample_sizes.applyInPandas(
        sample_ranks,
        "draw bigint, rank bigint, role string, ai_inflected boolean, n_known bigint",
    )
