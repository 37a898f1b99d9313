"""Strict JSON parsing that never returns partial results.

``from_json`` partially parses truncated documents and silently coerces numbers to strings.
Variants do neither, so input is parsed as a variant and then cast to a declared schema.
"""

from hirelake.functions.sqltext import let, literal

_OBJECT_START_PATTERN = literal(r"\A[ \t\r\n]*+\{")
_END_SENTINEL = "hirelake: end of document"
# Matches a string (with its colon if it is a key), a brace, or a run of other characters.
_TOKEN_PATTERN = literal(r"""(?s)("(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"{}]++|.)""")


def parse_json_object(text: str) -> str:
    """Parse ``text`` as a variant, returning null unless it is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of an array, followed by a sentinel. Duplicate keys resolve to the
    last value, regardless of session configuration.
    """
    json_array = f"""concat('[', {text}, ',"{_END_SENTINEL}"]')"""
    fallback = f"""IF(json_array_length({json_array}) = 2,
                        try_parse_json({_deduplicate_keys(json_array)}), NULL)"""
    wrapped = f"""IF({text} RLIKE {_OBJECT_START_PATTERN},
                     coalesce(try_parse_json({json_array}), {fallback}), NULL)"""
    unwrapped = f"""IF(try_variant_get(wrapped, '$[1]', 'string') = '{_END_SENTINEL}',
                       try_variant_get(wrapped, '$[0]'), NULL)"""
    return let("wrapped", wrapped, unwrapped)


def typed(variant: str, schema: str, path: str = "$") -> str:
    """Cast the value at ``path`` to ``schema``. Missing or incompatible fields become null."""
    return f"try_variant_get({variant}, {literal(path)}, {literal(schema)})"


def _deduplicate_keys(document: str) -> str:
    """Remove duplicate object keys from well-formed JSON, keeping the last occurrence.

    Tokens are scanned in reverse, accumulating the output in ``rest``. The ``open`` stack tracks
    each enclosing object's ``keys`` seen so far and the output length at the most recent one
    (``kept``). A duplicate key truncates the output back to that length.
    """
    key = "string(try_parse_json(left(token, length(token) - 1)))"
    stack_top = "get(walk.open, 0)"
    stack_tail = "slice(walk.open, 2, size(walk.open))"

    def build_state(output: str, stack: str) -> str:
        return f"named_struct('rest', {output}, 'open', {stack})"

    def build_stack_entry(keys: str) -> str:
        return (
            f"array(named_struct('keys', {keys}, 'kept', length(token || walk.rest)))"
        )

    updated_top = build_stack_entry(f"{stack_top}.keys || array({key})")
    merge_expr = f"""CASE
        WHEN token = '}}' THEN {build_state("token || walk.rest", f"{build_stack_entry('array()')} || walk.open")}
        WHEN token = '{{' THEN {build_state("token || walk.rest", stack_tail)}
        WHEN NOT (startswith(token, '"') AND endswith(token, ':'))
            THEN {build_state("token || walk.rest", "walk.open")}
        WHEN array_contains({stack_top}.keys, {key})
            THEN {build_state(f"right(walk.rest, {stack_top}.kept)", "walk.open")}
        ELSE {build_state("token || walk.rest", f"{updated_top} || {stack_tail}")}
        END"""
    initial_state = build_state(
        "''", "cast(array() AS array<struct<keys: array<string>, kept: int>>)"
    )
    tokens = f"reverse(regexp_extract_all({document}, {_TOKEN_PATTERN}))"
    return f"aggregate({tokens}, {initial_state}, (walk, token) -> {merge_expr}).rest"
