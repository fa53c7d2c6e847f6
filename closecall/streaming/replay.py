"""Backfill a streaming job from stored tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.times import epoch_microseconds
from closecall.session import run_concurrently
from closecall.sources.folders import Folder
from closecall.sources.tables import COMPRESSION
from closecall.streaming.job import StreamJob

# Candidate arrival time columns in priority order; the first one present in a table is used.
_ARRIVAL_COLUMNS = ("fetched_at", "load_ts", "inserted_at", "trained_at", "date")

_UNDELIVERED = "_undelivered"


def _assign_delivery(df: DataFrame, num_batches: int) -> Column:
    """Return each row's replay batch index, splitting by arrival time into batches of roughly equal size."""
    arrival_column = next(name for name in _ARRIVAL_COLUMNS if name in df.columns)
    arrival_micros = epoch_microseconds(F.col(arrival_column).cast("timestamp_ntz"))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    return sum(
        (F.when(arrival_micros > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
        F.lit(0),
    )


def replay(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    landing_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``tables`` through the job in batches ordered by arrival time, and return its output.

    The stream stops after each batch and resumes from its checkpoint. The tables are split only
    once per ``landing_dir``, so a restarted replay lands only the remaining batches. Afterwards
    the job can continue streaming live files from the same directory.
    """
    landing = Folder(job.spark, landing_dir)
    temp_dir = landing.draft_name()

    def stage_batches(name: str) -> None:
        df = tables[name].select(
            *job.inputs[name].names,
            _assign_delivery(tables[name], num_batches).alias("delivery"),
        )
        df.write.parquet(
            landing.path_of(temp_dir, name),
            partitionBy="delivery",
            compression=COMPRESSION,
        )
        landing.create(name)

    if not landing.holds(_UNDELIVERED):
        run_concurrently(
            job.spark, *[partial(stage_batches, name) for name in job.inputs]
        )
        landing.commit(temp_dir, _UNDELIVERED)
    for batch_index in range(num_batches):
        for name in job.inputs:
            partition_dir = f"{_UNDELIVERED}/{name}/delivery={batch_index}"
            if landing.holds(partition_dir):
                landing.commit(partition_dir, name, f"replay-{batch_index}")
        job.start(landing.path).awaitTermination()
    return job.read()
