"""Measure each syllabus's coverage of its target role's postings and recommend skills to add.

To avoid joining every syllabus to every posting, postings are aggregated into distinct skill sets
and each role's syllabi are split into batches of 64 (``panel``), with one bit slot (``seat``) per
syllabus. A bitmask per skill marks the syllabi that teach it, so a few bitwise operations test a
skill set against a whole batch, and identical outcomes are aggregated together.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hirelake.analytics.curriculum import normalize_syllabi
from hirelake.functions.sqltext import let, sql
from hirelake.operators.skew import with_window_columns
from hirelake.session import materialize, run_concurrently

# Broadcast threshold on total skills across all syllabi. Larger inputs use a salted shuffle join.
MAX_BROADCAST_SKILLS = 1_000_000
_SALT_BUCKETS = 256
_SLOTS_PER_MASK = 64


def syllabus_coverage(refined: DataFrame, syllabi: DataFrame) -> DataFrame:
    """Count postings per syllabus: fully covered, missing one skill, or missing only AI-era skills.

    Each posting has a weight of 1, split evenly across its skills. Summing the weights of a
    syllabus's skills therefore gives the sum of its per-posting coverage fractions.
    """
    market, courses, use_broadcast = _prepare_inputs(refined, syllabi)
    outcomes_expr = f"""map_entries(map('covered', fit.lacking_none, 'one_short', fit.lacking_one,
                                'has_basics', {_coverage_masks("foundational")}.lacking_none))"""
    outcome_counts = _count_by_slot(
        market,
        courses,
        let("fit", _coverage_masks("wanted"), outcomes_expr),
        use_broadcast,
    )
    return sql(
        """
        WITH weights AS (
            SELECT role, skill_id, sum(n / size(wanted)) AS weight,
                   sum(IF(place = 0, n, 0)) AS n_opened
            FROM $market LATERAL VIEW posexplode(wanted) AS place, skill_id GROUP BY ALL
        ), overall AS (
            SELECT syllabus_id, role, panel, seat, coalesce(sum(n_opened), 0) AS n_postings,
                   sum(IF(array_contains(taught, skill_id), weight, 0)) AS taught_weight
            FROM $courses LEFT JOIN weights USING (role) GROUP BY ALL
        ), counts AS (
            SELECT role, panel, seat, sum(n) FILTER (WHERE outcome = 'covered') AS covered,
                   sum(n) FILTER (WHERE outcome = 'one_short') AS one_short,
                   sum(n) FILTER (WHERE outcome = 'has_basics') AS has_basics
            FROM $outcomes GROUP BY ALL
        )
        SELECT syllabus_id, role AS target_role, n_postings, coalesce(covered, 0) AS n_covered,
               coalesce(one_short, 0) AS n_one_short,
               coalesce(has_basics, 0) - n_covered AS n_only_ai_short,
               try_divide(least(taught_weight, n_postings), n_postings) AS mean_coverage
        FROM overall LEFT JOIN counts USING (role, panel, seat)
        """,
        market=market,
        courses=courses,
        outcomes=outcome_counts,
    )


def curriculum_next_skills(
    refined: DataFrame, syllabi: DataFrame, steps: int = 5
) -> DataFrame:
    """Greedily recommend skills for each syllabus by marginal gain in fully covered postings."""
    market, courses, use_broadcast = _prepare_inputs(refined, syllabi)
    demand = sql(
        """
        SELECT role, skill_id, sum(n) AS demand
        FROM $market LATERAL VIEW explode(wanted) AS skill_id GROUP BY ALL
        """,
        market=market,
    )
    demand = materialize(demand)
    outcomes_expr = f"""array_append(
        transform(wanted, id -> (id AS outcome, fit.lacking_one & ~{_taught_by_mask("id")} AS seats)),
        (string(NULL) AS outcome, fit.lacking_none AS seats))"""
    recommendations = []
    for step in range(1, steps + 1):
        gains = _count_by_slot(
            market,
            courses,
            let("fit", _coverage_masks("wanted"), outcomes_expr),
            use_broadcast,
        )
        courses = materialize(_add_best_skill(courses, gains, demand))
        recommendations.append(
            courses.selectExpr("syllabus_id", f"{step} AS step", "added.*")
        )
    return reduce(DataFrame.union, recommendations)


def _add_best_skill(
    courses: DataFrame, gains: DataFrame, demand: DataFrame
) -> DataFrame:
    """Append each course's highest-gain missing skill to ``taught`` and record it in ``added``.

    Courses that already teach every required skill are dropped. Ties are broken by higher demand.
    The null outcome counts postings that are already covered.
    """
    return sql(
        """
        WITH options AS (
            SELECT role, panel, seat, outcome AS skill_id, sum(n) AS gain, max(demand) AS demand
            FROM (SELECT role, panel, seat, outcome, n, 0 AS demand FROM $gains
                  UNION ALL
                  SELECT role, panel, seat, skill_id, 0, demand
                  FROM $courses JOIN $demand USING (role)
                  WHERE NOT array_contains(taught, skill_id))
            GROUP BY ALL
        ), choices AS (
            SELECT role, panel, seat, sum(IF(skill_id IS NULL, gain, 0)) AS n_before,
                   min_by((skill_id, gain), (-gain, -demand, skill_id))
                       FILTER (WHERE skill_id IS NOT NULL) AS best
            FROM options GROUP BY ALL
        )
        SELECT syllabus_id, role, panel, seat, array_append(taught, best.skill_id) AS taught,
               struct(best.skill_id, best.gain, n_before + best.gain AS n_covered) AS added
        FROM $courses JOIN choices USING (role, panel, seat) WHERE best IS NOT NULL
        """,
        courses=courses,
        gains=gains,
        demand=demand,
    )


def _prepare_inputs(
    refined: DataFrame, syllabi: DataFrame
) -> tuple[DataFrame, DataFrame, bool]:
    """Return skill set counts by role, courses with bit slots, and whether to broadcast courses."""
    market = sql(
        """
        SELECT role, skills.skill_id AS wanted,
               filter(skills, skill -> NOT skill.ai_era).skill_id AS foundational, count(*) AS n
        FROM $refined WHERE size(skills) > 0 GROUP BY ALL
        """,
        refined=refined,
    )
    courses = normalize_syllabi(syllabi)
    size_query = courses.selectExpr("coalesce(sum(1 + size(taught)), 0) AS n_skills")
    market, indexed_courses, size_row = run_concurrently(
        refined.sparkSession,
        partial(materialize, market),
        partial(_assign_bit_slots, courses),
        size_query.first,
    )
    return market, indexed_courses, size_row.n_skills <= MAX_BROADCAST_SKILLS


def _assign_bit_slots(courses: DataFrame) -> DataFrame:
    numbered = with_window_columns(
        courses.selectExpr("*", "1 AS one"), ["role"], ["syllabus_id"], ["one"]
    )
    batch_expr = f"running_one DIV {_SLOTS_PER_MASK} AS panel"
    slot_expr = f"int(running_one % {_SLOTS_PER_MASK}) AS seat"
    return materialize(
        numbered.selectExpr("syllabus_id", "role", batch_expr, slot_expr, "taught")
    )


def _count_by_slot(
    market: DataFrame, courses: DataFrame, outcomes: str, use_broadcast: bool
) -> DataFrame:
    """Return partial posting counts ``n`` for each bit slot and ``outcome``.

    ``outcomes`` is a SQL expression that maps a skill set to an array of (outcome, bitmask) pairs,
    where the bitmask marks the slots with that outcome.
    """
    skill_masks = sql(
        """
        SELECT role, panel,
               map_from_entries(collect_list((skill_id, seats)) FILTER (WHERE skill_id IS NOT NULL))
                   AS teachers
        FROM (SELECT role, panel, skill_id, bit_or(shiftleft(1L, seat)) AS seats
              FROM $courses LATERAL VIEW OUTER explode(taught) AS skill_id GROUP BY ALL)
        GROUP BY role, panel
        """,
        courses=courses.repartition("role", "panel"),
    )
    if use_broadcast:
        joined = market.join(broadcast(skill_masks), "role")
    else:
        salted = market.selectExpr("*", f"pmod(hash(wanted), {_SALT_BUCKETS}) AS salt")
        replicated = skill_masks.selectExpr(
            "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt"
        )
        joined = salted.join(replicated, ["role", "salt"])
    return sql(
        f"""
        SELECT role, panel, seat, outcome, n
        FROM (SELECT role, panel, outcome, seats, sum(n) AS n
              FROM $tested LATERAL VIEW inline({outcomes}) AS outcome, seats
              WHERE seats <> 0 GROUP BY ALL)
        LATERAL VIEW explode(sequence(0, {_SLOTS_PER_MASK - 1})) AS seat
        WHERE bit_get(seats, seat) = 1
        """,
        tested=joined,
    )


def _taught_by_mask(skill_id: str) -> str:
    return f"coalesce(teachers[{skill_id}], 0L)"


def _coverage_masks(skill_ids: str) -> str:
    """Build SQL for two bitmasks: syllabi missing none of the skills, and missing exactly one."""
    return f"""aggregate(
        transform({skill_ids}, id -> {_taught_by_mask("id")}),
        (-1L AS lacking_none, 0L AS lacking_one),
        (so_far, teach) -> (
            so_far.lacking_none & teach AS lacking_none,
            so_far.lacking_one & teach | so_far.lacking_none & ~teach AS lacking_one))"""
