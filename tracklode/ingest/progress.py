"""Checkpoints that track which deliveries a store has ingested from a landing folder."""

import hashlib
import logging
from collections.abc import Iterable

from tracklode.sources.landing import Landing
from tracklode.sources.store import Store

log = logging.getLogger(__name__)


class DeliveryCheckpoint:
    """Tracks the deliveries that `job` has processed from a landing folder, with one marker file each in the store."""

    def __init__(self, store: Store, landing: Landing, job: str = "loaded"):
        self._landing = landing
        landing_id = hashlib.sha256(landing.location.uri().encode()).hexdigest()[:16]
        self.location = store.location / "load_progress" / landing_id
        self._markers = self.location / job

    def pending(self) -> list[str]:
        """Return unprocessed sealed deliveries. Raise FileNotFoundError if the landing folder is missing.

        Unsealed deliveries are deferred because a partial run would permanently store the wrong first observations.
        """
        if not self._landing.location.exists():
            raise FileNotFoundError(
                f"There is no landing folder {self._landing.location}"
            )
        sealed = self._landing.sealed()
        if unsealed := sorted(set(self._landing.deliveries()) - set(sealed)):
            log.warning("Waiting for the manifests of %s", ", ".join(unsealed))
        return sorted(
            set(sealed) - {name.removesuffix(".done") for name in self._markers.names()}
        )

    def is_done(self, delivery: str) -> bool:
        return (self._markers / f"{delivery}.done").exists()

    def record(self, deliveries: Iterable[str]) -> None:
        """Mark deliveries as processed. Call after the last write; a job that fails earlier safely reprocesses them."""
        for delivery in deliveries:
            if not self.is_done(delivery):
                (self._markers / f"{delivery}.done").publish_text("")
