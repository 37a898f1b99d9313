"""Read raw postings from JSON files."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.sqltext import listed, literal, sql
from hirelake.operators.skew import broadcast_or_salted_join
from hirelake.schemas import POSTING_FIELDS
from hirelake.session import materialize

LAYOUTS = ("auto", "lines", "array")

_SCHEMA = listed(
    "record_id bigint",
    "run_id bigint",
    *(f"{name} string" for name in POSTING_FIELDS),
    "unparsed string",
)
_NON_BLANK_PATTERN = literal(r"[^\s\ufeff]")
_OPENS_ARRAY = literal(r"\A[\s\ufeff]*+\[")
_OPENS_OBJECT = literal(r"\A\s*+\{")
# Spark part files are always JSON Lines, so they can skip layout detection.
_SPARK_PART_FILE_PATTERN = literal(r"\Apart-\d+-[0-9a-f-]{36}[.-]c\d+\.json")


def read_postings(spark: SparkSession, path: str, layout: str = "auto") -> DataFrame:
    """Read a file or directory of postings, ready for validation.

    Each file contains one posting per line or a single JSON array. ``auto`` detects the layout from
    the start of each file. Only JSON Lines files are splittable, so prefer them for large inputs.

    ``record_id`` and ``run_id`` are optional; ``record_id`` defaults to a content hash. A line or
    array element that cannot be parsed as a posting is flagged ``corrupt``, with its raw text in
    ``unparsed``. An array file that is not valid JSON becomes a single corrupt record.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    text = spark.read.text(path, wholetext=layout == "array", recursiveFileLookup=True)
    items = {
        "auto": _extract_items_by_layout,
        "lines": _extract_line_items,
        "array": _extract_array_items,
    }[layout](text)

    # Explode a single-element array so pushed-down filters don't parse the JSON again.
    record = f"from_json(item, {literal(_SCHEMA)}, map('columnNameOfCorruptRecord', 'unparsed'))"
    parsed_df = items.selectExpr("item", f"inline_outer(array({record}))")
    is_corrupt = f"unparsed IS NOT NULL OR NOT item RLIKE {_OPENS_OBJECT}"
    return parsed_df.selectExpr(
        f"coalesce(record_id, xxhash64({listed(*POSTING_FIELDS)})) AS record_id",
        "run_id",
        *POSTING_FIELDS,
        f"IF({is_corrupt}, item, NULL) AS unparsed",
        f"{is_corrupt} AS corrupt",
    )


def _extract_line_items(lines: DataFrame) -> DataFrame:
    return lines.filter(f"value RLIKE {_NON_BLANK_PATTERN}").selectExpr("value AS item")


def _extract_array_items(file_contents: DataFrame) -> DataFrame:
    """Explode whole-file JSON arrays into one row of JSON text per element."""
    items = r"from_json(trim(LEADING '\ufeff' FROM value), 'array<string>')"
    item_texts = (
        f"coalesce(transform({items}, item -> coalesce(item, 'null')), array(value))"
    )
    return file_contents.filter(f"value RLIKE {_NON_BLANK_PATTERN}").selectExpr(
        f"explode({item_texts}) AS item"
    )


def _extract_items_by_layout(text: DataFrame) -> DataFrame:
    """Extract items, detecting each file's layout from its first non-whitespace character."""
    lines = text.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_name AS name",
        "_metadata.file_block_start AS split",
        "value",
    )
    position = "(split, monotonically_increasing_id()) AS position"
    first_splits = lines.filter(
        f"split = 0 AND NOT name RLIKE {_SPARK_PART_FILE_PATTERN}"
    )
    array_files = sql(
        f"SELECT file FROM $heads GROUP BY file HAVING min_by(value RLIKE {_OPENS_ARRAY}, seen)",
        heads=first_splits.filter(f"value RLIKE {_NON_BLANK_PATTERN}").selectExpr(
            "*", "monotonically_increasing_id() AS seen"
        ),
    )
    if (array_files := materialize(array_files)).isEmpty():
        return _extract_line_items(lines)

    lines = lines.selectExpr("*", position)
    file_contents = sql(
        r"""
        SELECT array_join(sort_array(collect_list((position, value))).value, '\n') AS value
        FROM $lines GROUP BY file
        """,
        lines=broadcast_or_salted_join(
            lines, array_files, ["file"], "position", "semi"
        ),
    )
    json_lines = broadcast_or_salted_join(
        lines, array_files, ["file"], "position", "anti"
    )
    return _extract_array_items(file_contents).union(_extract_line_items(json_lines))
