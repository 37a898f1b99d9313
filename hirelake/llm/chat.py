"""Format conversations as training windows within a token budget, using only Spark SQL.

A turn is formatted as ``<|im_start|>`` role, line feed, text, ``<|im_end|>``, line feed. Roles are
URL-encoded. Text is escaped by inserting a backslash after any ``<`` that precedes ``|`` or a
backslash, which prevents marker injection and is reversible.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty,
duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation.
Empty input produces an empty result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hirelake.functions.sqltext import literal, sql
from hirelake.operators.skew import with_window_columns

TOKEN_BUDGET = 1024
HISTORY_TOKENS = 256
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Subword estimate: a token is up to four letters, up to three digits or one other visible character.
ESTIMATED_TOKENS = r"regexp_count(text, '[\\p{L}&&[^\\p{IsHan}]]{1,4}|\\d{1,3}|\\S')"

# The two markers, the role and two line feeds.
_TURN_OVERHEAD_TOKENS = 5
# Minimum fraction of the budget reserved for other turns, however long the system turn is.
_MIN_CAPACITY_FRACTION = 1 / 8


def format_windows(
    turns: DataFrame,
    budget: int = TOKEN_BUDGET,
    history_tokens: int = HISTORY_TOKENS,
    tokens_expr: str = ESTIMATED_TOKENS,
) -> DataFrame:
    """Split each conversation at turn boundaries into windows of at most ``budget`` tokens.

    Every turn is new in exactly one window. Before its new turns, a window repeats any leading
    system turn and, space permitting, the last turns of the previous window: up to
    ``history_tokens`` tokens, or just the last turn if it exceeds that limit. ``tokens_expr`` is a
    SQL expression for a text's token count.

    Output columns: ``conv_id``; ``first_turn``, the 1-based position of the first new turn;
    ``text``; ``n_repeated``, the number of repeated turns; ``loss_spans``, the 0-based ``start``
    and ``length`` in code points of each new assistant text, so repeated turns stay masked;
    ``n_tokens``; ``over_budget``, true when a turn or the system turn is too long, since turns are
    never split or truncated.
    """
    if budget < 1 or history_tokens < 0:
        raise ValueError(
            "The budget must be positive and the history must not be negative."
        )
    window_turns = _expand_window_turns(
        _assign_windows(
            _compute_token_offsets(turns, budget, tokens_expr), history_tokens
        ),
        history_tokens,
    )
    return sql(
        f"""
        WITH laid_out AS (
            SELECT *, sum(length(written)) OVER (PARTITION BY conv_id, first_turn ORDER BY place)
                      - {len(TURN_END)} - text_chars AS text_start
            FROM $members),
        gathered AS (
            SELECT conv_id, first_turn,
                   IF(first_turn > 1, coalesce(max(system_turn), ''), '') AS retained,
                   sort_array(collect_list((place, written))).written AS parts,
                   count_if(place < first_turn) AS n_history,
                   sort_array(collect_list((text_start, text_chars))
                              FILTER (WHERE is_target AND place >= first_turn)) AS targets,
                   max(system_tokens) + max(stop) - min(start) AS n_tokens
            FROM laid_out GROUP BY conv_id, first_turn)
        SELECT conv_id, first_turn, retained || array_join(parts, '') AS text,
               int(n_history) + int(retained <> '') AS n_repeated,
               transform(targets, t -> (int(length(retained) + t.text_start) AS start,
                                        t.text_chars AS length)) AS loss_spans,
               n_tokens, n_tokens > {budget} AS over_budget
        FROM gathered
        """,
        members=window_turns,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's formatted text, adding its new ``turns`` (role, text) and ``loss_text``."""
    formatted_turns = f"split(text, {literal(TURN_START.replace('|', '[|]'))})"
    new_turns = f"filter({formatted_turns}, (turn, place) -> place > n_repeated)"
    role = r"url_decode(substring_index(turn, '\n', 1))"
    header_length = r"instr(turn, '\n')"
    turn_text = _unescape(
        f"substr(turn, {header_length} + 1, length(turn) - {header_length} - {len(TURN_END)})"
    )
    target_text = _unescape("substr(text, span.start + 1, span.length)")
    return windows.withColumns(
        {
            "turns": expr(
                f"transform({new_turns}, turn -> ({role} AS role, {turn_text} AS text))"
            ),
            "loss_text": expr(
                f"array_join(transform(loss_spans, span -> {target_text}), '')"
            ),
        }
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the parsed windows for each conversation.

    Digests cannot be merged, so unlike formatting, this collects a whole conversation into one row.
    """
    transcript = (
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    return sql(
        f"""
        SELECT conv_id, n_turns, sha2(array_join(parts.transcript, ''), 256) AS turns_sha256,
               loss_chars, sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256,
               formatted_chars, bigint(size(parts)) AS n_windows
        FROM (
            SELECT conv_id, sum(size(turns)) AS n_turns, sum(length(loss_text)) AS loss_chars,
                   sum(length(text)) AS formatted_chars,
                   sort_array(collect_list((first_turn, {transcript} AS transcript, loss_text)))
                       AS parts
            FROM $read GROUP BY conv_id)
        """,
        read=parse_windows(windows),
    )


def _compute_token_offsets(
    turns: DataFrame, budget: int, tokens_expr: str
) -> DataFrame:
    """Format each turn and compute its position (``place``) and token range (``start``, ``stop``).

    A leading system turn is excluded from the ranges and reduces each window's capacity (``room``).
    """
    token_counts = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"bigint(greatest({tokens_expr}, 0)) + {_TURN_OVERHEAD_TOKENS} AS tokens",
    ).selectExpr(
        "*",
        "1L AS turns",
        "IF(role = 'system', tokens, 0) AS system_tokens",
        "IF(role = 'system', text, NULL) AS system_text",
    )
    running_totals = with_window_columns(
        token_counts,
        keys=["conv_id"],
        order=["isnull(turn)", "turn", "role", "text"],
        summed=["turns", "tokens"],
        leading=["system_tokens", "system_text"],
    )
    return running_totals.selectExpr(
        "conv_id",
        "running_turns AS place",
        f"{_format_turn('role', 'text')} AS written",
        f"length({_escape('text')}) AS text_chars",
        "role = 'assistant' AS is_target",
        "greatest(running_tokens - tokens - first_system_tokens, 0) AS start",
        "running_tokens - first_system_tokens AS stop",
        f"greatest({budget} - first_system_tokens, ceil({budget * _MIN_CAPACITY_FRACTION}D)) AS room",
        "first_system_tokens AS system_tokens",
        f"IF(stop > room, {_format_turn(literal('system'), 'first_system_text')}, NULL) AS system_turn",
    )


def _assign_windows(turn_offsets: DataFrame, history_tokens: int) -> DataFrame:
    """Add the first turn position of each turn's window (``own``) and the next (``following``).

    Prefix sums bucket each turn into a grid cell by its end offset, which avoids iterating over the
    conversation. The first cell spans the full capacity; later cells reserve space for history. A
    cell's first turn can start before the cell does, so turns that no longer fit overflow into a
    second window.
    """
    stride = f"room - least({history_tokens}, room div 2)"
    return sql(
        f"""
        WITH cells AS (
            SELECT *, greatest(ceil((stop - room) / ({stride})), 0) AS cell FROM $positions),
        halves AS (
            SELECT *,
                   place > min(place) OVER cell AND stop - min(start) OVER cell > room AS overflow
            FROM cells WINDOW cell AS (PARTITION BY conv_id, cell))
        SELECT *, min(place) OVER half AS own, max(place) OVER half + 1 AS following
        FROM halves WINDOW half AS (PARTITION BY conv_id, cell, overflow)
        """,
        positions=turn_offsets,
    )


def _expand_window_turns(assigned_turns: DataFrame, history_tokens: int) -> DataFrame:
    """Return one row per window (``first_turn``) and turn, including turns repeated as history."""
    return sql(
        f"""
        SELECT * FROM (
            SELECT *, min(IF(place >= first_turn, start, NULL)) OVER offered AS new_start,
                   max(stop) OVER offered AS new_stop
            FROM $assigned LATERAL VIEW explode(array(own, following)) AS first_turn
            WINDOW offered AS (PARTITION BY conv_id, first_turn))
        WHERE place >= first_turn
           OR {history_tokens} > 0 AND stop > start AND stop <= new_start AND new_stop - start <= room
              AND (new_start - start <= {history_tokens} OR place = first_turn - 1)
        """,
        assigned=assigned_turns,
    )


def _format_turn(role_expr: str, text_expr: str) -> str:
    start = literal(TURN_START)
    end = literal(TURN_END)
    return (
        rf"concat({start}, url_encode({role_expr}), '\n', {_escape(text_expr)}, {end})"
    )


def _escape(text_expr: str) -> str:
    return rf"replace(replace({text_expr}, '<\\', '<\\\\'), '<|', '<\\|')"


def _unescape(text_expr: str) -> str:
    return rf"replace({text_expr}, '<\\', '<')"
