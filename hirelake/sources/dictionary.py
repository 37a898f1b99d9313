"""Manually maintained reference tables that configure refinement."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import taxonomy
from hirelake.operators.taxonomy import Rules
from hirelake.session import run_concurrently
from hirelake.sources.tables import read_table
from hirelake.storage import files

_UNREVISED_TABLES = ("skill_facets", "role_prototypes", "syllabi", "alias_cache")


@dataclass(frozen=True)
class Dictionary:
    """A directory containing ``skill_defs``, ``skill_facets`` and ``role_prototypes``.

    ``context_window`` and ``score_floor`` are passed through to ``Rules``.
    """

    spark: SparkSession
    folder: str
    context_window: int = Rules.context_window
    score_floor: float = Rules.score_floor

    def table(self, name: str) -> DataFrame:
        """Read an input table from the dictionary directory."""
        return read_table(self.spark, self.folder, name)

    def taxonomy(self) -> DataFrame:
        """Return the resolved skills."""
        return taxonomy.resolve_skills(
            self.table("skill_defs"), self.table("skill_facets")
        )

    def prototypes(self) -> DataFrame:
        """Return the resolved role prototypes."""
        return taxonomy.resolve_prototypes(self.table("role_prototypes"))

    def rules(self) -> Rules:
        """Load the rules for skill extraction and role classification."""
        rules, prototypes = run_concurrently(
            self.spark,
            self.skill_rules,
            lambda: taxonomy.load_prototypes(self.prototypes()),
        )
        return replace(rules, prototypes=prototypes, score_floor=self.score_floor)

    def skill_rules(self) -> Rules:
        """Load only the skill extraction rules, for jobs that do not classify roles."""
        return Rules(
            taxonomy.load_skills(self.taxonomy()), context_window=self.context_window
        )

    def has(self, name: str) -> bool:
        """Return whether an optional table, such as ``syllabi``, exists."""
        return files.exists(self.spark, f"{self.folder}/{name}.parquet")

    def write_version(self, skills_df: DataFrame, versions_dir: str) -> "Dictionary":
        """Write a copy of this dictionary as ``version-N``, using the resolved ``skills_df``.

        If the latest version already has the same rules, return it without writing a new one.
        """
        version = max(
            files.list_entry_numbers(self.spark, versions_dir, "version-"), default=0
        )
        latest = replace(self, folder=f"{versions_dir}/version-{version}")
        if version and latest.rules() == replace(
            self.rules(), skills=taxonomy.load_skills(skills_df)
        ):
            return latest

        staging_dir = f"{versions_dir}/draft"
        folder = f"{versions_dir}/version-{version + 1}"
        tables = {
            name: self.table(name) for name in _UNREVISED_TABLES if self.has(name)
        }
        tables["skill_defs"] = (
            skills_df.repartition(1)
            .sortWithinPartitions("facet", "skill_id")
            .selectExpr(
                "monotonically_increasing_id() + 1 AS entry_no", "* EXCEPT (facet_name)"
            )
        )
        files.write_tables(
            {f"{name}.parquet": df for name, df in tables.items()}, staging_dir
        )
        files.rename(self.spark, staging_dir, folder)
        return replace(self, folder=folder)
