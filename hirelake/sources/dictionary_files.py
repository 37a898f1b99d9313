"""Import a dictionary from YAML files. See ``examples/`` for the formats."""

import datetime
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hirelake.schemas import INPUT_TABLES
from hirelake.sources.dictionary import Dictionary
from hirelake.storage import files

try:
    import yaml
except ImportError:
    yaml = None


def import_dictionary(
    spark: SparkSession,
    skills_file: str,
    roles_file: str,
    syllabus_files: Sequence[str],
    folder: str,
) -> Dictionary:
    """Convert the YAML files to dictionary tables under ``folder``, preserving entry order."""
    skills = _load_yaml(spark, skills_file)
    roles = _load_yaml(spark, roles_file)["roles"]
    syllabi = [_load_yaml(spark, path) for path in syllabus_files]
    rows_by_table = {
        "skill_facets": [
            {
                "facet": int(facet_id),
                "facet_name": facet.get("name"),
                "ai_era": facet.get("ai_era"),
            }
            for facet_id, facet in skills.get("facets", {}).items()
        ],
        "skill_defs": [
            skill | {"entry_no": ordinal, "skill_id": skill["id"]}
            for ordinal, skill in enumerate(skills["skills"], 1)
        ],
        "role_prototypes": [
            (prototype or {}) | {"role": role, "role_ord": ordinal}
            for ordinal, (role, prototype) in enumerate(roles.items(), 1)
        ],
        "syllabi": [
            syllabus
            | {
                "syllabus_id": ordinal,
                "source_accessed": _parse_date_accessed(syllabus),
            }
            for ordinal, syllabus in enumerate(syllabi, 1)
        ],
    }
    tables = {
        f"{name}.parquet": spark.createDataFrame(rows, INPUT_TABLES[name]).coalesce(1)
        for name, rows in rows_by_table.items()
    }
    files.write_tables(tables, folder)
    return Dictionary(spark, folder)


def _load_yaml(spark: SparkSession, path: str) -> dict:
    if yaml is None:
        raise ImportError(
            "Importing a YAML dictionary needs PyYAML: install hirelake[yaml]."
        )
    return yaml.safe_load(spark.read.text(path, wholetext=True).first().value)


def _parse_date_accessed(syllabus: dict) -> datetime.date | None:
    accessed = syllabus.get("source_accessed")
    return datetime.date.fromisoformat(str(accessed)) if accessed else None
