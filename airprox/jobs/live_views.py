"""SQL risk views that refresh when the store's tables change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from airprox.analytics import risk
from airprox.analytics.risk import OutsideBorderPolicy
from airprox.functions import classes
from airprox.operators.staging import materialize
from airprox.operators.zone_index import ZoneIndex
from airprox.sources import layouts
from airprox.sources.store import Store
from airprox.sources.tables import read_recent_days
from airprox.streaming.live import CurrentZones, Memo


class _CachingZoneIndex:
    """A zone index wrapper that caches `measure` results, so views over the same positions share one computation."""

    def __init__(self, index: ZoneIndex):
        self._index, self._pairs = index, Memo()

    def measure(self, positions: DataFrame, **options: object) -> DataFrame:
        cache_key = positions.semanticHash(), options
        return self._pairs.get(
            cache_key, lambda: materialize(self._index.measure(positions, **options))
        )


class LiveViews:
    """Registers the risk views named in `risk.VIEW_NAMES` and keeps them in sync with the store's tables.

    Spark binds a view to the files that exist when it is defined, so the views are re-registered whenever positions,
    zones or borders change through this `store`. `sql` also detects changes made by other processes. The zone index is
    rebuilt only when zones or borders change.

    Without `now`, the as-of time is the latest batch time. The last two minutes of positions are then materialized and
    measured once per change, and shared by all policies and queries. With a fixed `now`, all later rows are included too.
    These could span the whole table, so they are not materialized and each query scans them from the store.
    """

    def __init__(
        self,
        store: Store,
        policies: Sequence[OutsideBorderPolicy] = tuple(OutsideBorderPolicy),
        now: datetime | None = None,
    ):
        self._store = store
        self._forms = policies
        self._now = now
        self._zones = CurrentZones.stored_in(
            store,
            max((policy.reach for policy in policies), key=lambda reach: reach.value),
        )
        self._tables = [
            store[layout]
            for layout in (layouts.FLIGHTS, layouts.ZONES, layouts.BORDERS)
        ]
        self._recent = Memo()
        self._versions = self._as_of = None
        for table in self._tables:
            table.watchers.append(self._follow)
        self._follow()

    def sql(self, query: str) -> DataFrame:
        """Refresh stale views and run a query. The result does not reflect later changes."""
        self._follow()
        return self._store.spark.sql(query)

    @property
    def as_of(self) -> datetime:
        """The as-of time used by the latest view refresh."""
        return self._as_of

    def _follow(self) -> None:
        versions = {table.layout.name: table.version() for table in self._tables}
        if versions != self._versions:
            flights, self._as_of = self._recent.get(
                versions[layouts.FLIGHTS.name], self._recent_positions
            )
            index = self._zones.index()
            if len(self._forms) > 1 and not self._now:
                index = _CachingZoneIndex(index)
            for policy in self._forms:
                risk.register_risk_view(flights, index, self._as_of, policy)
            self._versions = versions

    def _recent_positions(self) -> tuple[DataFrame, datetime]:
        """Return the input positions for the views, and the as-of time."""
        flights, as_of = read_recent_days(
            self._store[layouts.FLIGHTS], risk.RECENCY_WINDOW, self._now
        )
        if self._now:
            return flights, as_of
        recent = flights.filter(risk.is_recent(flights, as_of)).filter(
            classes.IS_ELIGIBLE
        )
        return materialize(recent.select(*risk.STATE_COLUMNS)), as_of
