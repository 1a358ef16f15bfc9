"""Where inputs come from and where stored tables go.

``Landing`` names the delivered datasets in one folder: the raw records of
each service (``{service}_trips``), a later corrected delivery
(``{service}_resend``) and the two lookups. ``Warehouse`` lays out the
stored tables under one root: silver per service, the trip fact, the
reports, the quarantine and the catalog namespace's folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.services import SERVICES, service_spec
from farebox.operators.model import trip_fact, unified_trips
from farebox.operators.staging import staged_union
from farebox.session import path_exists, scratch_folder
from farebox.sources.lookups import dim_zone, load_payment_lookup, load_zone_lookup
from farebox.sources.raw import scan_raw, silver_rows


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def raw_path(self, service: str) -> str:
        return self.path(f"{service}_trips")

    def resend_path(self, service: str) -> str:
        return self.path(f"{service}_resend")

    def raw(self, service: str) -> DataFrame:
        return scan_raw(self.spark, self.raw_path(service))

    def resend(self, service: str) -> DataFrame:
        return scan_raw(self.spark, self.resend_path(service))

    def payments(self) -> DataFrame:
        return load_payment_lookup(self.spark, self.path("payment_types"))

    def zones(self) -> DataFrame:
        return load_zone_lookup(self.spark, self.path("taxi_zones"))

    def dim_zone(self) -> DataFrame:
        return dim_zone(self.zones())

    def silver(self, service: str) -> DataFrame:
        """Silver rows of every file month, derived lazily from the raw records."""
        return silver_rows(self.raw(service), service_spec(service))

    def has(self, service: str) -> bool:
        return path_exists(self.spark, self.raw_path(service))

    def union_rows(self, services=("green", "yellow")) -> DataFrame:
        """Staged, aligned and stacked rows of the services, all months; a
        service whose records were never delivered is an empty input."""
        present = [s for s in services if self.has(s)]
        if not present:
            raise FileNotFoundError(f"no raw records for {list(services)} under {self.root}")
        return staged_union({s: self.silver(s) for s in present}, SERVICES)

    def unified(self, services=("green", "yellow")) -> DataFrame:
        return unified_trips(self.union_rows(services), self.payments())

    def fact(self, services=("green", "yellow")) -> DataFrame:
        """The rows a full fact build stores, as one lazy plan (no writes)."""
        return trip_fact(self.unified(services), self.dim_zone())


@dataclass(frozen=True)
class Warehouse:
    root: str
    database: str = "farebox"

    @staticmethod
    def fresh(spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """An empty warehouse in a new folder under the shared checkpoint root."""
        return Warehouse(scratch_folder(spark, label))

    def silver(self, service: str) -> str:
        return f"{self.root}/silver/{service}"

    def rerouted_silver(self, service: str) -> str:
        return f"{self.root}/silver_by_pickup/{service}"

    def quarantine(self, service: str) -> str:
        return f"{self.root}/quarantine/{service}"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact/trips"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    @property
    def monthly_summary(self) -> str:
        return self.report("monthly_summary")

    @property
    def borough_report(self) -> str:
        return self.report("borough")

    @property
    def change_log(self) -> str:
        return f"{self.root}/audit/fact_changes"

    @property
    def history(self) -> str:
        return f"{self.root}/history/trips"

    @property
    def catalog_location(self) -> str:
        return f"{self.root}/catalog/{self.database}.db"

    def table_name(self, service: str) -> str:
        return f"{self.database}.ext_{service}_taxi"
