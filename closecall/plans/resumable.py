"""Resumable, idempotent ingestion that can restart from any point without loading a response twice."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.times import date_of, on_date
from closecall.operators.responses import Feed
from closecall.plans.ingest import LandedResponses, ingest
from closecall.session import run_concurrently
from closecall.sources.warehouse import RAW, Warehouse

_CLAIM = "claim"


def resume_load(
    warehouse: Warehouse, landed: LandedResponses, max_batches: int | None = None
) -> int:
    """Load all pending responses and return the number of batches processed.

    Responses are first claimed by ``payload_id`` in a ledger, then loaded in one atomic batch per
    claim and fetch date. The ledger and batch names are the only checkpoint state. Each run finishes
    earlier claims, then processes responses that have landed since, including late arrivals.
    ``max_batches`` limits the number of batches per feed.
    """

    def load_feed(feed: Feed, responses: DataFrame) -> int:
        batches = islice(_pending_batches(warehouse, feed, responses), max_batches)
        return len(
            [
                ingest(warehouse, feed, batch_df, batch=batch)
                for batch, batch_df in batches
            ]
        )

    return sum(
        run_concurrently(
            warehouse.spark,
            *[
                partial(load_feed, feed, responses)
                for feed, responses in landed.items()
            ],
        )
    )


def _claim_new_responses(
    warehouse: Warehouse, feed: Feed, responses: DataFrame
) -> DataFrame:
    """Record unclaimed responses in the ledger under a single claim ID and return the full ledger."""
    ledger = warehouse.table(RAW, f"claimed_{feed.landing_table}")
    if ledger.exists():
        responses = responses.join(ledger.read(), "payload_id", "left_anti")
        if responses.isEmpty():
            return ledger.read()
    claim_id = f"{_CLAIM}{len(ledger.batches()) + 1:06d}"
    entries = responses.select(
        F.lit(claim_id).alias("claim"),
        date_of("fetched_at").alias("night"),
        "payload_id",
    )
    return ledger.append(entries, claim_id).read()


def _pending_batches(
    warehouse: Warehouse, feed: Feed, responses: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and responses of each claimed batch missing from the raw or quarantine table."""
    claims = _claim_new_responses(warehouse, feed, responses)
    raw_table = warehouse.table(RAW, feed.raw_table).create()
    completed_batches = set(raw_table.batches()) & set(
        warehouse.quarantine(feed.landing_table).batches()
    )
    if not all(batch.startswith(_CLAIM) for batch in raw_table.batches()):
        # Another job, such as a refresh, also wrote to this table. Exclude responses that are already loaded.
        responses = responses.join(
            raw_table.read().select("payload_id").distinct(), "payload_id", "left_anti"
        )
    for claim_id, fetch_date in sorted(
        claims.select("claim", "night").distinct().collect()
    ):
        batch = f"{claim_id}-{fetch_date}"
        if batch not in completed_batches:
            batch_claims = claims.where(
                (F.col("claim") == claim_id) & (F.col("night") == fetch_date)
            )
            yield batch, responses.where(on_date("fetched_at", fetch_date)).join(
                batch_claims, "payload_id", "left_semi"
            )
