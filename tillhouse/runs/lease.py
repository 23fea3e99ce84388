"""Lease-based locking that prevents concurrent runs."""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from tillhouse.runs.monitoring import get_operations_warehouse
from tillhouse.storage.warehouse import ConcurrentChange, Warehouse

_LEASE = "lease"


class RunInProgress(RuntimeError):
    """Raised when another run holds the warehouse lease."""


def _acquire_or_renew(store: Warehouse, owner: str, term: timedelta) -> None:
    """Acquire or renew the lease for ``term`` from now, unless another owner still holds it."""
    try:
        with store.draft() as draft:
            holder, expires_at = draft.before.marks.get(_LEASE, (owner, 0))
            if holder != owner and (seconds_left := expires_at - time.time()) > 0:
                raise RunInProgress(
                    f"another run is active; if it has died, retry in {seconds_left:.0f}s"
                )
            draft.set_mark(_LEASE, [owner, time.time() + term.total_seconds()])
    except ConcurrentChange as error:
        raise RunInProgress(
            f"another run has just taken the lease at {store.root}"
        ) from error


@contextmanager
def exclusive_run(
    warehouse: Warehouse, term: timedelta = timedelta(minutes=2)
) -> Iterator[None]:
    """Hold the warehouse lease for the duration of the block, or raise ``RunInProgress``.

    A background thread renews the lease. If the process is killed, the lease expires, so there is
    no lock to clear manually. If a stalled run resumes after expiry, its commits still cannot
    overwrite or duplicate those of the next run: they fail with ``ConcurrentChange``.
    """
    store = get_operations_warehouse(warehouse)
    owner = uuid.uuid4().hex
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(term.total_seconds() / 3):
            _acquire_or_renew(store, owner, term)

    _acquire_or_renew(store, owner, term)
    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        _acquire_or_renew(store, owner, -term)
