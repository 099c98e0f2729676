"""One landing area: its tables and the derived DataFrames most jobs start from."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import delimited as dl
from landfall.operators.notifications import unnest_notifications
from landfall.operators.routing import route_arrivals, rules_upsert
from landfall.plans import cleaning
from landfall.sources.tables import read_table


@dataclass
class LandingArea:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def messages(self) -> DataFrame:
        return self.table("landing_messages")

    @property
    def objects(self) -> DataFrame:
        return self.table("landing_objects")

    @property
    def lines(self) -> DataFrame:
        return self.table("object_lines")

    @property
    def events(self) -> DataFrame:
        return self.table("job_events")

    @property
    def rules(self) -> DataFrame:
        return self.table("routing_rules")

    @property
    def rule_changes(self) -> DataFrame:
        return self.table("rule_changes")

    @cached_property
    def current_rules(self) -> DataFrame:
        """The rule table with all later writes applied."""
        return rules_upsert(self.rules, self.rule_changes)

    @property
    def catalog_tables(self) -> DataFrame:
        return self.table("catalog_tables")

    @property
    def catalog_columns(self) -> DataFrame:
        return self.table("catalog_columns")

    # ------------------------------------------------------------------ derived

    @cached_property
    def arrivals(self) -> DataFrame:
        return unnest_notifications(self.messages)

    @cached_property
    def routed(self) -> DataFrame:
        """route_arrivals with rule bounds and the remaining record fields kept."""
        return route_arrivals(self.messages, self.rules, keep_bounds=True, keep_record=True)

    @cached_property
    def routed_now(self) -> DataFrame:
        """As ``routed``, by the current rules."""
        return route_arrivals(self.messages, self.current_rules, keep_bounds=True, keep_record=True)

    @cached_property
    def scanned(self) -> tuple[DataFrame, DataFrame]:
        """(headers, records) of every captured delimited file, dialect by key suffix."""
        return dl.scan(self.lines)

    @cached_property
    def cleaning_files(self) -> DataFrame:
        return cleaning.cleaning_files(self.routed)

    @cached_property
    def cleaned(self) -> tuple[DataFrame, DataFrame]:
        """(headers, kept records) of every file routed to a cleaning job."""
        return cleaning.clean_records(self.lines, self.cleaning_files)

    def cleaned_tagged(self) -> DataFrame:
        """Kept records of routed files with their arrival's extension, job and column names."""
        hdrs, kept = self.cleaned
        files = self.cleaning_files.select("version_id", "extension", "job_name")
        return kept.join(files, "version_id")

    def scratch(self, name: str) -> str:
        from landfall.session import scratch_path
        return scratch_path(self.spark, name)
