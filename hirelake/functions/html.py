"""Extract visible text, elements and links from stored HTML pages.

A tag spans from ``<`` to the next ``>`` and its name is case-insensitive. An element's content
extends to the next closing tag with the same name, or to the end of the page. The extraction
functions expect the output of ``strip_hidden_markup``.
"""

from hirelake.functions.sqltext import let, literal, literals
from hirelake.functions.text import split_lines, strip

# Named entities to decode; all others are left unchanged.
ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "nbsp": "\xa0"}

_BYTE_ORDER_MARK = "0000FEFF"
_NAME_END = r"(?![^\s/>])"
_BLOCK_TAGS = "br|p|div|li|dt|dd|h[1-6]|header|footer"
_HIDDEN_MARKUP_PATTERN = literal(
    rf"(?is)<(?:!--.*?(?:-->|\z)|(head|script|style){_NAME_END}.*?(?:</\1{_NAME_END}[^>]*+>|\z))"
)
_LEADING_ENTITY = literal(
    rf"\A&({'|'.join(ENTITIES)}|#0*\d{{1,7}}|#[xX]0*\p{{XDigit}}{{1,6}});"
)


def strip_hidden_markup(html: str) -> str:
    """Remove comments and head, script and style elements from a page."""
    return f"regexp_replace({html}, {_HIDDEN_MARKUP_PATTERN}, '')"


def lines(html: str) -> str:
    """Extract the non-empty lines of visible text, decoded and trimmed."""
    block_tag = f"</?(?:{_BLOCK_TAGS}){_NAME_END}"
    # Anchoring each match to the previous one keeps this linear even if many "<" are never closed.
    block_tag_pattern = literal(rf"(?i)\G({_pattern_until_tag(block_tag)})<[^>]*+>")
    any_tag_pattern = literal(r"\G([^<]*+)<[^>]*+>")
    plain_text = rf"regexp_replace(regexp_replace({html}, {block_tag_pattern}, '$1\n'), {any_tag_pattern}, '$1')"
    raw_lines = split_lines(plain_text)
    cleaned = f"transform(array_remove({raw_lines}, ''), piece -> {strip(decode_entities('piece'))})"
    return f"array_remove({cleaned}, '')"


def text(html: str) -> str:
    """Extract the visible text as a newline-separated string."""
    return rf"array_join({lines(html)}, '\n')"


def decode_entities(encoded: str) -> str:
    """Decode common named entities and all numeric entities in a single pass."""
    entity_map = f"map_from_arrays(array({literals(ENTITIES)}), array({literals(ENTITIES.values())}))"
    code_point = """IF(entity ILIKE '#x%', int(conv(substr(entity, 3), 16, 10)),
                   int(substr(entity, 2)))"""
    # Decode only Unicode scalar values: nothing above U+10FFFF, and no surrogates.
    character = f"""IF(code <= {0x10FFFF} AND (code < {0xD800} OR code > {0xDFFF}),
        decode(unhex(concat('{_BYTE_ORDER_MARK}', lpad(hex(code), 8, '0'))), 'UTF-32'), NULL)"""
    decoded = f"""concat(
        IF(startswith(entity, '#'), {let("code", code_point, character)}, {entity_map}[entity]),
        substr(chunk, length(entity) + 3))"""
    decoded_chunk = let("entity", f"regexp_extract(chunk, {_LEADING_ENTITY})", decoded)
    return f"""IF(contains({encoded}, '&'),
        array_join(transform(split({encoded}, '(?=&)'), chunk -> coalesce({decoded_chunk}, chunk)), ''),
        {encoded})"""


def first_element(html: str, tag: str = "[a-z][a-z0-9-]*+", having: str = "") -> str:
    """Extract the content of the first matching ``tag`` element, or an empty string.

    ``having`` is an optional attribute filter built with ``attribute_matches``.
    """
    prefix = _pattern_until_tag(f"<{tag}{_NAME_END}{having}")
    content = _pattern_until_tag(rf"</\1{_NAME_END}")
    pattern = rf"(?i)\A{prefix}<({tag})[^>]*+>({content})"
    return f"regexp_extract({html}, {literal(pattern)}, 2)"


def elements(html: str, tag: str, nested: bool = False) -> str:
    """Extract the contents of all ``tag`` elements, including nested ones if ``nested`` is set."""
    content = f"({_pattern_until_tag(f'</{tag}{_NAME_END}')})"
    pattern = rf"(?i)\G{_pattern_until_tag(f'<{tag}{_NAME_END}')}<[^>]*+>"
    pattern += f"(?={content})" if nested else content
    return f"regexp_extract_all({html}, {literal(pattern)})"


def links(html: str) -> str:
    """Extract and decode the quoted ``href`` values of all ``a`` tags, in document order."""
    href_prefix = f"<a{_NAME_END}{_pattern_until_attribute_value('href')}"
    quoted_value = """(?:"[^">]*+"|'[^'>]*+')"""
    pattern = rf"""(?is)\G{_pattern_until_tag(href_prefix + quoted_value)}{href_prefix}(["'])(.*?)\1[^>]*+>"""
    hrefs = f"regexp_extract_all({html}, {literal(pattern)}, 2)"
    return f"transform({hrefs}, href -> {decode_entities('href')})"


def attribute_matches(name: str, substring: str, anywhere: bool = False) -> str:
    """Build a regex for an attribute whose value, quoted or not, starts with ``substring``.

    If ``anywhere`` is set, the substring can appear at any position in the value.
    """
    value_prefix = (
        r"""(?:"[^">]*?|'[^'>]*?|(?!["'])[^\s>]*?)""" if anywhere else """["']?"""
    )
    return rf"{_pattern_until_attribute_value(name)}{value_prefix}(?-i:\Q{substring}\E)"


def _pattern_until_tag(tag_pattern: str) -> str:
    """Build a regex that consumes text and whole tags up to ``tag_pattern``, without backtracking."""
    return f"(?:[^<]++|(?!{tag_pattern})<[^>]*+>?)*+"


def _pattern_until_attribute_value(name: str) -> str:
    """Build a regex that consumes a tag's attributes up to the value of attribute ``name``."""
    target_attribute = rf"\s{name}\s*="
    return rf"""(?:(?!{target_attribute})(?:"[^">]*+"|'[^'>]*+'|[^>]))*+{target_attribute}\s*+"""
