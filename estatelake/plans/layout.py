"""Where each table of a lake lives below its root folder."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths of the lake's tables below ``root`` (any Hadoop file system URI)."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def fact(self) -> str:
        return self._p("fact")

    @property
    def receipts(self) -> str:
        return self._p("fact_receipts")

    @property
    def rejected_requests(self) -> str:
        return self._p("rejected_requests")

    def gold(self, name: str) -> str:
        return self._p("gold", name)

    @property
    def speed(self) -> str:
        return self._p("speed")

    @property
    def listing_versions(self) -> str:
        return self._p("listing_versions")

    @property
    def live_market(self) -> str:
        return self._p("live_market")

    @property
    def models(self) -> str:
        return self._p("models", "house_price")

    @property
    def range_models(self) -> str:
        return self._p("models", "price_ranges")

    @property
    def metrics(self) -> str:
        return self._p("models", "house_price_metrics")

    @property
    def predictions(self) -> str:
        return self._p("gold", "predictions_house_price")

    @property
    def valuations(self) -> str:
        return self._p("valuations")

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)
