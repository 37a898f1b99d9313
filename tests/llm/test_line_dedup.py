import random
from collections import Counter

from hirelake.llm import line_dedup
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows

LINES = (
    "Subscribe to our letter",
    " SUBSCRIBE to our letter\r",
    "Subscribe to our letter ",
    "ÉÉÉÉÉÉÉÉÉÉ",
    "éééééééééé",
    "nine long",
    "ten longer",
    "",
    "  ",
    "🎉" * 9,
)


def brute_force_dedup(docs):
    first_doc_by_line = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_drop_repeated_lines_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_line():
        return (
            rng.choice(LINES)
            if rng.random() < 0.5
            else f"line number {rng.randrange(900)}"
        )

    line_counts = [*(rng.randrange(1, 12) for _ in range(300)), 5_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(generate_line() for _ in range(n)) for n in line_counts),
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    cleaned = line_dedup.drop_repeated_lines(
        with_conflicting_columns(documents(spark, docs))
    )
    assert set(rows(cleaned, "doc_id", "text", "n_lines", "n_dropped")) == set(
        brute_force_dedup(docs)
    )
    assert set(rows(cleaned, "bitmap", "lines")) == {("own bitmap", "own lines")}
    assert "Python" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_keep_bitmaps_are_run_length_encoded(spark):
    footer = "a shared footer"
    docs = [
        (1, f"{footer}\n{footer}"),
        (2, f"a\nb\n{footer}\n{footer}\nc"),
        (3, footer),
    ]
    runs = [{"start": 0, "length": 2}, {"start": 4, "length": 1}]
    assert rows(line_dedup.build_keep_bitmaps(documents(spark, docs))) == [
        (2, 2, runs),
        (3, 1, []),
    ]


def test_duplicate_and_null_ids(spark):
    line = "a shared footer"
    docs = [(None, line), (1, line), (1, line), (2, "a"), (2, f"b\n{line}")]
    cleaned = line_dedup.drop_repeated_lines(documents(spark, docs))
    assert Counter(rows(cleaned, "doc_id", "text")) == Counter(
        [(None, line), (1, line), (2, "b")]
    )


def test_empty_input(spark):
    assert rows(line_dedup.drop_repeated_lines(documents(spark, []))) == []
