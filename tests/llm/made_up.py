"""Synthetic documents for tests. Contains no real data."""

import random
import string

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "digest",
    "winner",
    "place",
    "features",
    "vote",
    "calibrated",
    "prediction",
    "probability",
    "label",
    "listed_id",
    "count",
    "bitmap",
    "lines",
    "item",
    "size",
    "Salt",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "x",
    "a b",
    "\x00",
    " 　\u0085",
    "İÉß 資料 🎉",
    "▁ ▁▁x",
    "<|endoftext|>",
    "a <|endoftext|> b<s></s><unk>",
    "it's  we'll   \n\n x \r\n",
    "y" * 30_000,
    " " * 5_000 + "z",
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words, in which short words repeat frequently."""
    letters = string.ascii_lowercase[:12]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n_words)]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df):
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES`` that is not already present."""
    names = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))
