"""Read input tables from a data folder, where each is a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pillarcard import filesystem
from pillarcard.operators.ownership import build_ownership_lookup
from pillarcard.operators.scope import filter_to_scope
from pillarcard.operators.scoring import score_pillars_from_summary, summarize_statuses
from pillarcard.operators.weights import flatten


@dataclass(frozen=True)
class Tables:
    """Input table reader: `tables["name"]` reads a table, and the methods build common intermediate DataFrames."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(filesystem.escape_glob(self.path(name)))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def scoped(self) -> DataFrame:
        """Return the measurements filtered to the default community."""
        return filter_to_scope(self["measurements"])

    def summary(self) -> DataFrame:
        return summarize_statuses(self.scoped())

    def weights(self) -> DataFrame:
        return flatten(self["pillar_config"])

    def pillars(self) -> DataFrame:
        return score_pillars_from_summary(self.summary(), self.weights())

    def lookup(self) -> DataFrame:
        return build_ownership_lookup(self["acronym_owners"])
