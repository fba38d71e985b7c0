"""End-to-end build of the star schema from three raw CSV files, with restart and full refresh.

    load_purchases -> export_purchases --+
    stage_reviews -----------------------+-> facts
    stage_logs -> dimensions ------------+

The three branches run concurrently. A failed stage stops its branch and blocks the facts stage.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.functions.text import KEYWORD
from reelmart.plans import purchases, staging
from reelmart.plans.dimensions import DIMENSIONS, create_dimensions
from reelmart.plans.facts import compare_facts, resolve_facts, write_facts
from reelmart.plans.names import DATABASE, TableNames
from reelmart.plans.stages import RunPolicy, Stage, run_stage
from reelmart.session import run_concurrently
from reelmart.sources.catalog import (
    create_database,
    identifier,
    register_external,
    drop_external_table,
)
from reelmart.sources.csv_feeds import CsvSettings
from reelmart.sources.folders import Folder, unique_name
from reelmart.sources.journal import Journal

BRANCHES = (
    ("load_purchases", "export_purchases"),
    ("stage_reviews",),
    ("stage_logs", "dimensions"),
)
FACTS_STAGE = "facts"
STAGES = (*(name for branch in BRANCHES for name in branch), FACTS_STAGE)
FIRST_BUILD = "initial"


@dataclass(frozen=True)
class WarehouseConfig:
    """Input paths, output location and read options for a warehouse build."""

    reviews_file: str
    logs_file: str
    purchases_file: str
    root: str
    database: str = DATABASE
    names: TableNames = TableNames()
    keyword: str = KEYWORD
    strict_logs: bool = False
    reviews_csv: CsvSettings = CsvSettings()
    logs_csv: CsvSettings = CsvSettings()
    purchases_csv: CsvSettings = CsvSettings()
    staging_format: str | None = None


@dataclass(frozen=True)
class _Sources:
    """Loaders for a build's typed purchase lines, flagged reviews and extracted logs."""

    lines: Callable[[], DataFrame]
    reviews: Callable[[], DataFrame]
    logs: Callable[[], DataFrame]

    @classmethod
    def raw_files(cls, spark: SparkSession, config: WarehouseConfig) -> "_Sources":
        review_args = config.reviews_file, config.reviews_csv, config.keyword
        return cls(
            partial(
                purchases.read_lines, spark, config.purchases_file, config.purchases_csv
            ),
            partial(staging.read_reviews, spark, *review_args),
            partial(
                staging.read_logs,
                spark,
                config.logs_file,
                config.logs_csv,
                config.strict_logs,
            ),
        )


class Warehouse:
    """A warehouse at `config.root`. Each build has a folder and a journal of completed stages."""

    def __init__(
        self,
        spark: SparkSession,
        config: WarehouseConfig,
        policy: RunPolicy | None = None,
    ):
        self.spark = spark
        self.config = config
        self.policy = policy or RunPolicy()
        self.names = config.names.in_database(config.database)
        self._refreshes = Journal(spark, f"{config.root}/builds")
        self._raw_files = _Sources.raw_files(spark, config)

    def build(self, only: Collection[str] = STAGES) -> None:
        """Run the pending stages, or just register the tables if the build is already complete.

        `only` restricts the stages to run. Each branch stops at its first unlisted pending stage.
        """
        if unknown_stages := set(only) - set(STAGES):
            raise ValueError(f"unknown stages: {sorted(unknown_stages)}")
        self._run(self.builds()[-1], self.config.database, self._raw_files, only)

    def refresh(self, build_id: str | None = None) -> None:
        """Run a full refresh from the raw files and replace the tables.

        The new build runs in a private database, and the public tables switch to it only after
        its facts are written. A failure therefore keeps the old facts consistent with the staged
        logs that their ids derive from. Pass a failed refresh's `build_id` to resume it.
        """
        self._replace(build_id or unique_name(), self._raw_files)

    def restate(
        self, build_id: str, lines: DataFrame, reviews: DataFrame, logs: DataFrame
    ) -> None:
        """Like `refresh`, but rebuild from typed purchase lines, staged reviews and staged logs."""
        self._replace(build_id, _Sources(lambda: lines, lambda: reviews, lambda: logs))

    def register(self) -> None:
        """Register the current build's completed tables in this session's catalog."""
        self._register(self.builds()[-1], self.config.database)

    def builds(self) -> list[str]:
        """Return the ids of previously active builds, followed by the current build's id."""
        return [FIRST_BUILD, *(entry.label for entry in self._refreshes.entries())]

    def pinned_names(self, build_id: str | None = None) -> TableNames:
        """Return table names pinned to a build (default: current) and unaffected by refreshes."""
        build_id = build_id or self.builds()[-1]
        database = self._private_database(build_id)
        self._register(build_id, database)
        return self.config.names.in_database(database)

    def superseded_folders(self) -> list[str]:
        """Return the stage folders left on disk by earlier builds and failed attempts."""
        active_folders = {
            entry.folder for entry in self._journal(self.builds()[-1]).entries()
        }

        def list_dirs(folder: str) -> list[str]:
            names = Folder(self.spark, folder).names()
            return [
                f"{folder}/{name}" for name in names if not name.startswith("_journal")
            ]

        folders = (
            stage
            for build in list_dirs(self._refreshes.root)
            for stage in list_dirs(build)
        )
        return [folder for folder in folders if folder not in active_folders]

    def facts(self) -> DataFrame:
        """Return the stored facts with their surrogate keys resolved to dimension members."""
        return resolve_facts(self.spark, self.names)

    def changes(self) -> DataFrame:
        """Return the fact rows added or changed by the current build, with their previous measures.

        If the previous build's facts are missing, all rows are treated as added.
        """
        *previous_builds, _ = self.builds()
        previous_entry = previous_builds and self._journal(previous_builds[-1]).find(
            FACTS_STAGE
        )
        if not previous_entry or not Folder(self.spark, previous_entry.folder).count():
            current_facts = self.facts()
            return compare_facts(current_facts.limit(0), current_facts)
        load_previous = partial(
            resolve_facts, self.spark, self.pinned_names(previous_builds[-1])
        )
        return compare_facts(*run_concurrently(self.spark, load_previous, self.facts))

    def control_totals(self) -> DataFrame:
        """Return each table's `row_count` and `control_total`, for reconciling builds."""
        names = self.names
        checks = [
            ("purchases_typed", names.purchases_typed, "sum(quantity)"),
            ("purchases_export", names.purchases_export, "sum(quantity)"),
            ("movies_reviews", names.reviews, "sum(positive_review)"),
            ("logs_reviews", names.logs, "count(log_date)"),
            *[(d.role, d.view(names), f"sum({d.key})") for d in DIMENSIONS],
            ("facts_movie_analytics", names.facts, "sum(review_count)"),
        ]
        table_totals = [
            self.spark.table(identifier(table)).selectExpr(
                f"'{label}' AS table_name",
                "count(*) AS row_count",
                f"coalesce({total_expr}, 0) AS control_total",
            )
            for label, table, total_expr in checks
        ]
        return reduce(DataFrame.unionByName, table_totals)

    def _replace(self, build_id: str, sources: _Sources) -> None:
        """Run and publish a build. The final journal write commits; earlier failures roll back."""
        if build_id in self.builds():
            self.register()
            return
        self._run(build_id, self._private_database(build_id), sources, STAGES)
        try:
            self._register(build_id, self.config.database)
            self._refreshes.record(build_id, self._journal(build_id).root)
        except BaseException:
            self.register()
            raise

    def _journal(self, build_id: str) -> Journal:
        return Journal(self.spark, f"{self._refreshes.root}/{build_id}")

    def _private_database(self, build_id: str) -> str:
        return re.sub("[^0-9A-Za-z]", "_", f"{self.config.database}_build_{build_id}")

    def _run(
        self, build_id: str, database: str, sources: _Sources, only: Collection[str]
    ) -> None:
        journal = self._journal(build_id)
        stages = self._stages(database, sources)

        def run_branch(branch: tuple[str, ...]) -> bool:
            for name in branch:
                if name not in only and not journal.find(name):
                    return False
                run_stage(stages[name], journal, self.policy)
            return True

        if all(
            run_concurrently(
                self.spark, *[partial(run_branch, branch) for branch in BRANCHES]
            )
        ):
            run_branch((FACTS_STAGE,))

    def _register(self, build_id: str, database: str) -> None:
        """Register a build. Facts are dropped first and registered last to avoid mixing builds."""
        stages = self._stages(database, self._raw_files)
        drop_external_table(self.spark, self.config.names.in_database(database).facts)
        for entry in self._journal(build_id).entries():
            stages[entry.label].register(entry.folder)

    def _stages(self, database: str, sources: _Sources) -> dict[str, Stage]:
        create_database(
            self.spark, database, f"{self.config.root}/databases/{database}"
        )
        names = self.config.names.in_database(database)
        stages = _define_stages(self.spark, self.config, names, sources)
        return {stage.name: stage for stage in stages}


def _define_stages(
    spark: SparkSession, config: WarehouseConfig, names: TableNames, sources: _Sources
) -> list[Stage]:
    file_format = config.staging_format or staging.get_default_format(spark)

    def register_typed_purchases(folder: str) -> None:
        drop_external_table(spark, names.purchases_typed)
        purchases.open_typed_table(spark, names.purchases_typed, folder)

    def load_typed_purchases(folder: str) -> None:
        # Each attempt appends to an empty table, so a retry cannot create duplicate rows.
        drop_external_table(spark, names.purchases_typed)
        purchases.open_typed_table(spark, names.purchases_typed, folder).append(
            sources.lines()
        )

    def export_purchases(folder: str) -> None:
        typed_table = names.purchases_typed
        export_table = names.purchases_export
        purchases.export_purchases(spark, typed_table, folder, table=export_table)

    def stage_reviews(folder: str) -> None:
        staging.stage(sources.reviews(), folder, names.reviews, file_format)

    def stage_logs(folder: str) -> None:
        staging.stage(sources.logs(), folder, names.logs, file_format)

    def create_views(_folder: str) -> None:
        create_dimensions(spark, names)

    register_table = partial(register_external, spark)
    register_staged = partial(register_table, file_format=file_format)
    return [
        Stage("load_purchases", load_typed_purchases, register_typed_purchases),
        Stage(
            "export_purchases",
            export_purchases,
            partial(purchases.register_export, spark, names.purchases_export),
        ),
        Stage(
            "stage_reviews",
            stage_reviews,
            partial(register_staged, names.reviews, schema=schemas.STAGED_REVIEWS),
        ),
        Stage(
            "stage_logs",
            stage_logs,
            partial(register_staged, names.logs, schema=schemas.STAGED_LOGS),
        ),
        Stage("dimensions", create_views, create_views),
        Stage(
            FACTS_STAGE,
            partial(write_facts, spark, names),
            partial(register_table, names.facts, schema=schemas.FACTS),
        ),
    ]
