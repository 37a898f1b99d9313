"""Test HTML parsing against a character-by-character reference parser on synthetic malformed HTML."""

import random
import re

from hirelake.functions import html
from tests.support import evaluate_expression

SEPARATOR = "\N{LINE SEPARATOR}"
HTML_FRAGMENTS = (
    "<p>",
    "</P>",
    "<br/>",
    "<b>",
    "<pre>",
    "<h1>",
    "</h1 >",
    "<H1 id=x>",
    "<h10>",
    "<header>",
    "<head>",
    "</head>",
    "<script x>",
    "</SCRIPT>",
    "<!--",
    "-->",
    "<",
    ">",
    "\r",
    " ",
    SEPARATOR,
    "\xa0",
    "文",
    "a",
    "$1",
    "\\",
    "&",
    "&amp;",
    "lt;",
    "&nbsp;",
    "&#10;",
    "&#x1F389;",
    "&copy;",
    "&#55296;",
    "&#9999999;",
)
LINE_BREAK_TAGS = {"<br>", "<p>", "</p>", "<h1>", "</h1>", "<header>"}
DECODED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&nbsp;": "\xa0",
    "&#10;": "\n",
    "&#x1F389;": "🎉",
}


def strip_hidden_elements(page):
    visible_markup, pos = "", 0
    while pos < len(page):
        remaining = page[pos:].lower()
        closing_tags = {"<!--": "-->", "<head>": "</head>", "<script ": "</script>"}
        opening_tag = next(
            (tag for tag in closing_tags if remaining.startswith(tag)), None
        )
        if opening_tag is None:
            visible_markup = visible_markup + page[pos]
            pos = pos + 1
        else:
            end = remaining.find(closing_tags[opening_tag], len(opening_tag))
            pos += len(remaining) if end < 0 else end + len(closing_tags[opening_tag])
    return visible_markup


def tokens(markup):
    """Yield text characters unchanged and tags as lowercase ``<name>`` tokens without attributes."""
    while markup:
        if markup[0] == "<" and ">" in markup:
            tag, markup = markup[1:].split(">", 1)
            yield f"<{re.match(r'/?[^ \r/]*', tag.lower())[0]}>"
        else:
            yield markup[0]
            markup = markup[1:]


def extract_lines(html_tokens):
    text = "".join(
        token if len(token) == 1 else "\r" * (token in LINE_BREAK_TAGS)
        for token in html_tokens
    )
    raw_lines = text.replace(SEPARATOR, "\r").split("\r")
    decoded = (
        re.sub("|".join(DECODED_ENTITIES), lambda m: DECODED_ENTITIES[m[0]], line)
        for line in raw_lines
    )
    return [line.strip() for line in decoded if line.strip()]


def extract_heading(html_tokens):
    tokens_after_h1 = (
        html_tokens[html_tokens.index("<h1>") + 1 :] if "<h1>" in html_tokens else []
    )
    return "\n".join(
        extract_lines(tokens_after_h1[: [*tokens_after_h1, "</h1>"].index("</h1>")])
    )


def test_lines_and_heading_match_reference_on_malformed_html(spark):
    rng = random.Random(5)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(16))) for _ in range(4000)
    ]
    markup = html.strip_hidden_markup("value")
    heading_expr = html.text(html.first_element(markup, "h1"))
    parsed = evaluate_expression(
        spark, f"array({html.lines(markup)}, array({heading_expr}))", pages
    )
    for page, actual in zip(pages, parsed):
        html_tokens = list(tokens(strip_hidden_elements(page)))
        assert actual == [
            extract_lines(html_tokens),
            [extract_heading(html_tokens)],
        ], page


def test_decodes_numeric_entities_across_unicode_planes(spark):
    code_points = (0x41, 0xFF, 0x4E00, 0xFEFF, 0xFFFE, 0x10FFFF)
    encoded = [
        template.format(code)
        for code in code_points
        for template in ("&#{:09};", "&#X{:x};")
    ]
    decoded = [chr(code) for code in code_points for _ in range(2)]
    assert evaluate_expression(spark, html.decode_entities("value"), encoded) == decoded


def test_links(spark):
    page = """<a href=bare><abbr href="no"><a data-href="no"><a title=" href='no'" HREF = 'x"y'>
        <A\nhref="a?b&amp;c"><b title="<a href='no'>"><a href=""><a href="cut" """
    assert evaluate_expression(spark, html.links("value"), [page]) == [
        ['x"y', "a?b&c", ""]
    ]


def test_elements(spark):
    page = '<a>1<a>2</a><i class="x">3</i><U CLASS="a salary">4<b>5</b></u>6'
    assert evaluate_expression(spark, html.elements("value", "a"), [page]) == [
        ["1<a>2"]
    ]
    assert evaluate_expression(
        spark, html.elements("value", "a", nested=True), [page]
    ) == [["1<a>2", "2"]]
    salary_expr = html.first_element(
        "value", having=html.attribute_matches("class", "salary", anywhere=True)
    )
    assert evaluate_expression(spark, salary_expr, [page, "<p>salary</p>"]) == [
        "4<b>5</b>",
        "",
    ]


def test_matches_unquoted_attributes(spark):
    link_expr = html.first_element(
        "value", "a", html.attribute_matches("href", "/companies/")
    )
    pages = [
        "<a href=/x/companies/y>no</a><a id=1 href=/companies/x>Acme</a>",
        "<a href=/>no</a>",
    ]
    assert evaluate_expression(spark, link_expr, pages) == ["Acme", ""]
    salary_expr = html.first_element(
        "value", having=html.attribute_matches("class", "salary", anywhere=True)
    )
    pages = [
        "<p class=x salary>no</p><div class=job-salary>5</div>",
        '<p class="x"salary>no</p>',
    ]
    assert evaluate_expression(spark, salary_expr, pages) == ["5", ""]


def test_parses_large_page_without_truncation(spark):
    script = "x<" * 200_000
    links = '<a href="/j">a&amp;</a><p>' * 50_000
    page = f"<script>{script}</script>{links}" + "<p " * 50_000
    markup = html.strip_hidden_markup("value")
    counts_expr = f"array(size({html.lines(markup)}), size({html.links(markup)}))"
    assert evaluate_expression(spark, counts_expr, [page]) == [[50_001, 50_000]]
