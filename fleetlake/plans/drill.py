"""Recovery drill for the driver loads: interrupt a load, retry it, and rerun for idempotency."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.dimensions import DriverVersions, LoadFailed, run_loads
from fleetlake.plans.driver_feeds import ChangeLogFeed
from fleetlake.sources.lake import Lake

logger = logging.getLogger(__name__)


class _FailBeforeCommitVersions(DriverVersions):
    """Injects a failure after a load's files reach the table directory but before the commit."""

    def _publish(self, load_id: str) -> None:
        raise InterruptedError("stopped by the drill")


def driver_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver history after interrupting, retrying and then replaying its last load.

    The result matches an uninterrupted run. Attempts share only the state persisted in the lake.
    """
    lake = Lake.temporary(spark)
    loads = [
        load
        for load in ChangeLogFeed.stored(spark, data_dir).loads()
        if not load.is_empty
    ]
    run_loads(DriverVersions(lake, skip_replayed=True), loads[:-1])
    try:
        run_loads(_FailBeforeCommitVersions(lake, skip_replayed=True), loads)
    except LoadFailed as exc:
        if not isinstance(exc.__cause__, InterruptedError):
            raise
        logger.warning("%s; running it again", exc)
    for _ in range(2):
        versions = DriverVersions(lake, skip_replayed=True)
        run_loads(versions, loads)
    return versions.table.read()
