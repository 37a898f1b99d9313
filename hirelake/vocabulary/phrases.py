"""Discover new skill phrases from the contexts in which known skills appear.

Unknown skills occur in the same contexts as known ones: after 熟悉 or "using", between 、 and
與, or at the end of a bullet. The boundary tokens around known mentions can therefore segment even
Chinese text. A phrase is a likely skill if its context distribution resembles that of known skills.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from hirelake.functions.sqltext import sql
from hirelake.operators.skew import broadcast_or_salted_join
from hirelake.operators.taxonomy import Rules
from hirelake.session import materialize
from hirelake.vocabulary import token_blocks
from hirelake.vocabulary.coverage import with_gaps
from hirelake.vocabulary.resolvers import Resolver

cloudpickle.register_pickle_by_value(token_blocks)

# Bytes of text per dictionary-encoded block. Bounds task memory without affecting results.
BLOCK_BYTES = 1 << 19


def discover_skill_phrases(
    postings: DataFrame,
    rules: Rules,
    resolver: Resolver,
    min_postings: int = 3,
    min_score: float = 0.4,
    max_words: int = 4,
    max_characters: int = 10,
) -> DataFrame:
    """Return likely skill phrases missing from the taxonomy, for maintainers to review.

    A phrase is up to ``max_words`` Latin words, or from two to ``max_characters`` Han characters.
    It starts after any token observed before a known mention, and ends before a token that follows
    known mentions more often than expected by chance.

    ``score``, from 0 to 1, is the overlap (Bhattacharyya coefficient) between the context token
    distributions of the phrase and of known skills, taking the lower of the left and right sides.
    A phrase matched by ``resolver`` is a ``synonym`` of ``skill_id``; any other is a ``new_skill``.
    """
    blocks = materialize(_tokenize_gaps(postings, rules))
    candidates = _extract_candidate_phrases(
        blocks, materialize(_find_boundary_tokens(blocks)), max_words, max_characters
    )
    scored = _score_candidates(candidates)
    phrases = materialize(
        scored.filter(f"n_postings >= {min_postings:d} AND score >= {min_score}")
    )
    return phrases.join(
        resolver(phrases.select("surface")), "surface", "left"
    ).selectExpr(
        "surface AS phrase",
        "IF(skill_id IS NULL, 'new_skill', 'synonym') AS suggestion",
        "skill_id",
        "n_postings",
        "score",
    )


def _tokenize_gaps(postings: DataFrame, rules: Rules) -> DataFrame:
    """Tokenize the text between mentions into numbered blocks of whole postings."""
    gaps = with_gaps(postings, rules).select("posting_id", "gaps")
    schema = f"""posting_ids array<{dict(gaps.dtypes)["posting_id"]}>, tokens array<string>,
        posting_ends array<int>, gap_offsets array<int>,
        n array<int>, n_opening array<int>, n_closing array<int>, codes binary"""
    blocks = gaps.mapInArrow(
        partial(token_blocks.encode, block_bytes=BLOCK_BYTES), schema
    )
    return blocks.selectExpr("monotonically_increasing_id() AS block", "*")


def _find_boundary_tokens(blocks: DataFrame) -> DataFrame:
    """Return tokens adjacent to mentions with opening, closing and overall relative frequencies."""
    counts = sql(
        """
        SELECT ltrim(used.tokens) AS token, sum(used.n) AS n, sum(used.n_closing) AS n_closing,
               sum(used.n_opening) AS n_opening
        FROM $blocks LATERAL VIEW inline(arrays_zip(tokens, n, n_opening, n_closing)) used
        GROUP BY 1
        """,
        blocks=blocks,
    )
    return sql(
        """
        SELECT token, n / (SELECT sum(n) FROM $counts) AS overall,
               try_divide(n_opening, (SELECT sum(n_opening) FROM $counts)) AS opening,
               try_divide(n_closing, (SELECT sum(n_closing) FROM $counts)) AS closing
        FROM $counts WHERE n_opening + n_closing > 0
        """,
        counts=materialize(counts),
    )


def _with_boundary_tokens(blocks: DataFrame, boundary_tokens: DataFrame) -> DataFrame:
    """Add each block's boundary tokens as ``borders``. A frequency of 0 disables that side."""
    block_tokens = blocks.selectExpr("block", "posexplode(tokens) AS (code, token)")
    block_tokens = block_tokens.selectExpr("block", "code", "ltrim(token) AS token")
    return sql(
        """
        WITH known AS (
            SELECT block, collect_list((code, coalesce(opening, 0) AS opening,
                                        IF(closing > overall, closing, 0) AS closing)) AS borders
            FROM $used GROUP BY block)
        SELECT /*+ SHUFFLE_HASH(known) */
               posting_ids, posting_ends, gap_offsets, tokens, codes, borders
        FROM $blocks JOIN known USING (block)
        """,
        blocks=blocks,
        used=broadcast_or_salted_join(
            block_tokens, boundary_tokens, ["token"], "block", "inner"
        ),
    )


def _extract_candidate_phrases(
    blocks: DataFrame, boundary_tokens: DataFrame, max_words: int, max_characters: int
) -> DataFrame:
    """Extract the phrases between each opening token and the next closing token.

    Returns one row per phrase and posting, with its left and right context.
    """
    extract = partial(
        token_blocks.fill_slots, max_words=max_words, max_characters=max_characters
    )
    schema = f"""posting_id {blocks.schema["posting_ids"].dataType.elementType.simpleString()},
        surface string, opener string, opening double, closer string, closing double"""
    # Hash the tokens so that Spark can aggregate these rows without a sort.
    return sql(
        """
        SELECT surface, array(
            ('open' AS side, min_by(xxhash64(opener), lot) AS token, min_by(opening, lot) AS share),
            ('close' AS side, min_by(xxhash64(closer), lot) AS token, min_by(closing, lot) AS share)
        ) AS neighbours
        FROM (SELECT *, xxhash64(posting_id, opener, closer) AS lot FROM $slots)
        GROUP BY surface, posting_id
        """,
        slots=_with_boundary_tokens(blocks, boundary_tokens).mapInArrow(
            extract, schema
        ),
    )


def _score_candidates(slots: DataFrame) -> DataFrame:
    return sql(
        """
        WITH counts AS (
            SELECT surface, side, token, share, count(*) AS n
            FROM (SELECT surface, inline(neighbours) FROM $slots) GROUP BY ALL
        ), sides AS (
            SELECT surface, sum(n) AS n_postings, sum(sqrt(n * share)) / sqrt(sum(n)) AS overlap
            FROM counts GROUP BY surface, side
        )
        SELECT surface, n_postings, round(min(overlap), 6) AS score FROM sides GROUP BY ALL
        """,
        slots=slots,
    )
