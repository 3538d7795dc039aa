"""Input tables and derived datasets shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airprox.analytics import risk
from airprox.operators.zone_index import DistanceLimits, ZoneIndex
from airprox.sources.tables import FlightFolder, Tables


class Inputs(Tables):
    @property
    def zones(self) -> DataFrame:
        return self["restricted_airspace"]

    @property
    def borders(self) -> DataFrame:
        return self["country_borders"]

    @property
    def flights(self) -> DataFrame:
        return self["flights"]

    @property
    def flights_by_day(self) -> FlightFolder:
        return FlightFolder(self.spark, self.path("flights"))

    def zone_index(self, limits: DistanceLimits = DistanceLimits.FULL) -> ZoneIndex:
        return ZoneIndex.build(self.zones, self.borders, limits)

    def risk_pairs(self, limits: DistanceLimits = DistanceLimits.FULL) -> DataFrame:
        return risk.risk_pairs(self.flights, self.zone_index(limits))
