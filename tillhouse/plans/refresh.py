"""Rebuild the seven silver and gold tables in a single resumable run.

Each completed table stores build metadata in its directory: the version of its rules and digests of
its own files and its input files. A table is up to date while that metadata matches. It is stale if
it is partially written or corrupted, or if its inputs or rules have changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_sum
from tillhouse.model import (
    COUNTRY_ALIASES,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCTS_NEXT,
    PRODUCTS_RAW,
    UNKNOWN,
    USERS_CLEAN,
    USERS_NEXT,
    USERS_RAW,
    Table,
)
from tillhouse.operators import cleaning
from tillhouse.operators.summaries import union_all, union_labeled
from tillhouse.plans.warehouse import DIMENSIONS, RECIPES, SILVER, Recipe, Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Tables within a stage are built concurrently from the outputs of earlier stages.
STAGES = (SILVER, DIMENSIONS, (FACT_SALES,))
# Normalize each customer's home country to a code, as is done for order delivery countries.
USER_COUNTRY_CODES_RECIPE = Recipe(
    cleaning.clean_users, (USERS_RAW, COUNTRY_ALIASES), "coded countries"
)


def refresh(
    warehouse: Warehouse,
    resume: bool = False,
    stages: Sequence[Sequence[Table]] = STAGES,
) -> list[Table]:
    """Build and register tables stage by stage, and return those that were rebuilt.

    With ``resume``, up-to-date tables are not rewritten. A failure stops later stages from running.
    """
    digests: dict[Table, str] = {}

    def refresh_table(table: Table) -> bool:
        lineage = warehouse.origin(table, digests)
        metadata = warehouse.record(table) if resume else {}
        is_stale = not lineage.items() <= metadata.items() or metadata[
            "files"
        ] != warehouse.digest(table)
        if is_stale:
            warehouse.build(table, lineage)
        digests[table] = warehouse.record(table)["files"]
        warehouse.vouch_for(table)
        warehouse.lake.register(table)
        return is_stale

    rebuilt: list[Table] = []
    for stage in stages:
        rebuilt.extend(
            compress(stage, run_concurrently(warehouse.spark, refresh_table, stage))
        )
    return rebuilt


def summarize_tables(
    tables: Mapping[str, DataFrame], count_unknown: bool = False
) -> DataFrame:
    """Return each table's row count and, for tables of order lines, the total amount.

    ``count_unknown`` adds a count of unknown-country rows for tables with a country column.
    """

    def compute_totals(df: DataFrame) -> DataFrame:
        amount = (
            rounded_sum() if "line_amount" in df.columns else F.lit(None).cast("double")
        )
        measures = [F.count("*").alias("row_count"), amount.alias("amount")]
        if count_unknown:
            has_country = "country" in df.columns
            unknown_count = (
                F.count_if(F.col("country") == UNKNOWN) if has_country else F.lit(None)
            )
            measures.append(unknown_count.cast("bigint").alias("unknown_countries"))
        return df.agg(*measures)

    return union_labeled(
        "table_name", {name: compute_totals(df) for name, df in tables.items()}
    )


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the seven stored silver and gold tables, keyed by name."""
    return {table.name: warehouse.lake.read(table) for table in RECIPES}


def refresh_lake(
    spark: SparkSession, data_dir: str, root: str | None = None, resume: bool = False
) -> DataFrame:
    """Rebuild all silver and gold tables from the feeds, or only the stale ones with ``resume``."""
    warehouse = Warehouse(spark, data_dir, root)
    refresh(warehouse, resume)
    return summarize_tables(read_stored_tables(warehouse))


def resume_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate an interrupted refresh, resume it, and report which tables were rebuilt."""
    interrupted = Warehouse(spark, data_dir, root)
    refresh(interrupted, stages=[SILVER, [DIM_DATE]])
    # Worst-case failure point: the data files are written but the build metadata is not.
    interrupted.lake.replace(DIM_PRODUCT, interrupted.derive(DIM_PRODUCT))

    restarted = Warehouse(spark, data_dir, interrupted.lake.root)
    rebuilt_names = [table.name for table in refresh(restarted, resume=True)]
    summary = summarize_tables(read_stored_tables(restarted))
    return summary.withColumn("rebuilt", F.col("table_name").isin(rebuilt_names))


def refresh_after_new_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the lake, then rebuild the fact table on the next product and customer snapshots."""
    warehouse = Warehouse(spark, data_dir, root)
    refresh(warehouse)
    snapshots = {
        PRODUCTS_RAW: warehouse.feed(PRODUCTS_NEXT),
        USERS_RAW: warehouse.feed(USERS_NEXT),
    }
    # The orders have not changed, so they are not cleaned again.
    refresh(warehouse.with_feeds(snapshots), resume=True)
    return warehouse.lake.read(FACT_SALES)


def refresh_after_rule_change(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Roll out customer country codes and report which tables each of three refreshes rebuilds.

    The first run uses the default rules and the others the new one. Each detects changes itself.
    """
    runs = []
    overrides = {USERS_CLEAN: USER_COUNTRY_CODES_RECIPE}
    for run_no, recipes in enumerate([{}, overrides, overrides], 1):
        warehouse = Warehouse(spark, data_dir, root, recipes=recipes)
        root = warehouse.lake.root
        rebuilt_names = [table.name for table in refresh(warehouse, resume=True)]
        summary = summarize_tables(read_stored_tables(warehouse), count_unknown=True)
        is_rebuilt = F.col("table_name").isin(rebuilt_names).alias("rebuilt")
        runs.append(
            materialize(summary.select(F.lit(run_no).alias("run_no"), "*", is_rebuilt))
        )
    return union_all(runs)
