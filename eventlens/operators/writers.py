"""Send net changes to a live store from the executors.

The folds in ``eventlens.operators.sinks`` compute what a target should
hold; these writers push the same net changes to a running document index
or key-value store.  Each task opens its own client from a factory, sends
its partition in chunks, and retries the items the store rejects.  The
client is the caller's: anything with the methods below works, which keeps
the library free of store drivers.

Document clients implement ``bulk(actions) -> rejected`` where ``actions``
is a list of dicts (index, id, op, body) and ``rejected`` the sublist to
retry.  Key-value clients implement ``apply(mutations) -> rejected`` over
dicts (key, op, fields / value / member, score, expire_at).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame


class RejectedWrites(RuntimeError):
    """Raised when items are still rejected after every retry."""


def _chunks(rows: Iterable, size: int) -> Iterator[list]:
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def send_with_retry(send: Callable[[list], list], items: list, retries: int, backoff_s: float) -> None:
    """Send ``items``; resend what ``send`` returns as rejected, up to ``retries`` times."""
    pending = items
    for attempt in range(retries + 1):
        pending = send(pending) or []
        if not pending:
            return
        if attempt < retries:
            time.sleep(backoff_s * (2 ** attempt))
    raise RejectedWrites(f"{len(pending)} writes still rejected after {retries} retries")


def _send_partitions(df: DataFrame, client_factory, method: str, batch_size: int,
                     retries: int, backoff_s: float) -> None:
    def run(rows):
        client = client_factory()
        try:
            for chunk in _chunks((r.asDict(recursive=True) for r in rows), batch_size):
                send_with_retry(getattr(client, method), chunk, retries, backoff_s)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def send_documents(actions: DataFrame, client_factory, batch_size: int = 1000, retries: int = 3,
                   backoff_s: float = 0.5) -> None:
    """Send document actions (index, id, op, body) in bulk requests of ``batch_size``.

    Actions are grouped by document so that one document's actions go to one
    task in apply order.
    """
    ordered = (actions.select("index", "id", "op", "body", *[c for c in ("pos", "seq") if c in actions.columns])
               .repartition("index", "id"))
    if "pos" in actions.columns:
        ordered = ordered.sortWithinPartitions("index", "id", "pos", "seq")
    _send_partitions(ordered, client_factory, "bulk", batch_size, retries, backoff_s)


def send_mutations(mutations: DataFrame, client_factory, batch_size: int = 1000, retries: int = 3,
                   backoff_s: float = 0.5) -> None:
    """Send key-value mutations, one key's mutations to one task in apply order."""
    cols = mutations.columns
    ordered = mutations.repartition("key")
    order = [c for c in ("pos", "seq") if c in cols]
    if order:
        ordered = ordered.sortWithinPartitions("key", *order)
    _send_partitions(ordered, client_factory, "apply", batch_size, retries, backoff_s)
