"""Build definitions for the silver and gold tables, and access to all tables by name."""

from __future__ import annotations

import warnings
from collections import ChainMap
from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.model import (
    COUNTRY_ALIASES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    PRODUCTS_RAW,
    USERS_CLEAN,
    USERS_RAW,
    Table,
)
from tillhouse.operators import cleaning, star
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.feeds import Feed, find_feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.sizing import fits_broadcast

BUILD_METADATA_FILE = "_build.json"


class Recipe(NamedTuple):
    """A table's build definition: its operator, input tables and logic version.

    Bump ``version`` whenever the operator's output changes for the same input.
    """

    operator: Callable[..., DataFrame]
    inputs: tuple[Table, ...]
    version: str = "1"


class OutdatedTableWarning(UserWarning):
    """Issued when a job reads a stale stored table."""


SILVER = (ORDERS_CLEAN, PRODUCTS_CLEAN, USERS_CLEAN)
DIMENSIONS = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER)
RECIPES = {
    ORDERS_CLEAN: Recipe(cleaning.clean_orders, (ORDERS_RAW, COUNTRY_ALIASES)),
    PRODUCTS_CLEAN: Recipe(cleaning.clean_products, (PRODUCTS_RAW,)),
    USERS_CLEAN: Recipe(cleaning.clean_users, (USERS_RAW,)),
    DIM_DATE: Recipe(star.build_dim_date, (ORDERS_CLEAN,)),
    DIM_PRODUCT: Recipe(star.build_dim_product, (PRODUCTS_CLEAN,)),
    DIM_CUSTOMER: Recipe(star.build_dim_customer, (USERS_CLEAN,)),
    FACT_SALES: Recipe(star.build_fact_sales, SILVER),
}
FACT_FROM_RAW = Recipe(
    star.fact_from_raw, (ORDERS_RAW, COUNTRY_ALIASES, PRODUCTS_CLEAN, USERS_CLEAN)
)


class Warehouse:
    """Access to a directory of source feeds and the lake built from them.

    ``feeds`` overrides the source of individual input tables, and ``recipes`` overrides the
    default build definitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        feeds: Mapping[Table, Feed] | None = None,
        recipes: Mapping[Table, Recipe] | None = None,
    ):
        self.spark = spark
        self.lake = Lake(spark, root)
        self.recipes = ChainMap(dict(recipes or {}), RECIPES)
        self._data_dir = data_dir
        self._feeds = dict(feeds or {})
        # A temporary lake only contains data from this run, so it needs no freshness checks.
        self._lasting = root is not None
        self._vouched_for: set[Table] = set()

    def with_feeds(self, feeds: Mapping[Table, Feed]) -> Warehouse:
        """Return a warehouse over the same lake with the given feeds overridden."""
        merged_feeds = {**self._feeds, **feeds}
        return Warehouse(
            self.spark, self._data_dir, self.lake.root, merged_feeds, self.recipes
        )

    def feed(self, table: Table) -> Feed:
        """Resolve the feed for an input table."""
        return self._feeds.get(table) or find_feed(self.spark, self._data_dir, table)

    def path(self, table: Table) -> str:
        """Return the storage path of a feed or of a silver or gold table."""
        return self.lake.path(table) if table in RECIPES else self.feed(table).path

    def read(self, table: Table, first_month: Column | None = None) -> DataFrame:
        """Read a feed or a silver or gold table, deriving the table lazily if it is not stored.

        Stored partitions before ``first_month`` are pruned.
        """
        if table not in RECIPES:
            return self.feed(table).read(self.spark)
        if not self.lake.holds(table):
            return self.derive(table)
        self._warn_if_outdated(table)
        if first_month is None:
            return self.lake.read(table)
        return self.lake.read_since(table, first_month)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def fact_with(self, *dimensions: Table) -> list[DataFrame]:
        """Return the fact table and the given dimensions for a row-level join.

        Joining a dimension that is too large to broadcast first scans the fact table for hot keys.
        In that case the fact table is materialized so that it is computed only once.
        """
        dimension_dfs = self.read_all(*dimensions)
        read_fact = (
            self.read if all(map(fits_broadcast, dimension_dfs)) else self.stored
        )
        return [read_fact(FACT_SALES), *dimension_dfs]

    def derive(self, table: Table) -> DataFrame:
        """Return a lazy DataFrame that computes the table from its inputs."""
        uses_defaults = all(
            self.recipes[t] == RECIPES[t] for t in (ORDERS_CLEAN, FACT_SALES)
        )
        skips_silver = (
            table == FACT_SALES and uses_defaults and not self.lake.holds(ORDERS_CLEAN)
        )
        recipe = FACT_FROM_RAW if skips_silver else self.recipes[table]
        return recipe.operator(*self.read_all(*recipe.inputs))

    def build(self, table: Table, lineage: dict | None = None) -> DataFrame:
        """Compute and overwrite a table, then return the stored rows.

        ``lineage`` is recorded if given. Silver tables in a persistent lake always record theirs.
        """
        if lineage is None and self._lasting and table in SILVER:
            lineage = self.origin(table)
        stored_df = self.lake.replace(table, self.derive(table))
        if lineage is not None:
            self.note(table, {**lineage, "files": self.digest(table)})
        self.vouch_for(table)
        return stored_df

    def stored(self, table: Table) -> DataFrame:
        """Read a stored table, building it first if missing. Use when a job reads it repeatedly."""
        return self.read(table) if self.lake.holds(table) else self.build(table)

    def stored_all(self, *tables: Table) -> list[DataFrame]:
        """Call ``stored`` on the tables concurrently. They must not depend on each other."""
        return run_concurrently(self.spark, self.stored, tables)

    def digest(self, table: Table) -> str:
        """Return a fingerprint of the files in a feed or stored table."""
        return files.listing_digest(self.spark, self.path(table))

    def origin(self, table: Table, digests: Mapping[Table, str] | None = None) -> dict:
        """Return the lineage a build would have now: the recipe version and input digests."""
        recipe, cache = self.recipes[table], digests or {}
        inputs = {
            source.name: cache.get(source) or self.digest(source)
            for source in recipe.inputs
        }
        return {"rules": recipe.version, "inputs": inputs}

    def record(self, table: Table) -> dict:
        """Read a table's build metadata (lineage and ``files`` digest), if available."""
        return files.read_json_record(
            self.spark, f"{self.path(table)}/{BUILD_METADATA_FILE}"
        )

    def note(self, table: Table, metadata: dict) -> None:
        files.write_json_record(
            self.spark, f"{self.path(table)}/{BUILD_METADATA_FILE}", metadata
        )

    def vouch_for(self, table: Table) -> None:
        """Skip the freshness check on subsequent reads of the table."""
        self._vouched_for.add(table)

    def _warn_if_outdated(self, table: Table) -> None:
        """Warn if build metadata shows that the table or any upstream table is stale."""
        if not self._lasting or table not in RECIPES or table in self._vouched_for:
            return
        self.vouch_for(table)
        if reason := self._fault(table):
            warnings.warn(
                f"{table.name} {reason}; refresh the lake", OutdatedTableWarning
            )
        for source in self.recipes[table].inputs:
            self._warn_if_outdated(source)

    def _fault(self, table: Table) -> str | None:
        if self.lake.is_being_updated(table):
            return "was left half replaced"
        metadata = self.record(table)
        sources = self.recipes[table].inputs
        digests = {
            src: self.record(src).get("files", "?") for src in sources if src in RECIPES
        }
        # A lake can be read without its feeds, in which case there is nothing to compare against.
        with suppress(FileNotFoundError):
            if (
                "inputs" in metadata
                and not self.origin(table, digests).items() <= metadata.items()
            ):
                return "was built from other input or rules"
        return None
