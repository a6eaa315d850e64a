"""Versioned storage for trained models, so that later runs can load them by name."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from fleetlake.sources.load_tables import LoadStore

MODEL_DIR_CONF_KEY = "spark.fleetlake.modelDir"


class ModelStore:
    """Stores the versions of one model in a directory named after it.

    The parent directory is set by `MODEL_DIR_CONF_KEY` and defaults to `fleetlake_models` in the
    session's warehouse. Saving creates a new version and never modifies one that may be in use.
    """

    def __init__(self, spark: SparkSession, name: str):
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/fleetlake_models"
        self.root = f"{spark.conf.get(MODEL_DIR_CONF_KEY, default_dir)}/{name}"
        self._versions = LoadStore(spark, self.root)

    def save(self, write: Callable[[str], None]) -> str:
        """Call `write` with the path of a new version, mark it complete and return the path."""
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        write(self._versions.path(version))
        self._versions.finish(version)
        return self._versions.path(version)

    def newest(self) -> str:
        """Return the path of the latest complete version."""
        if not (version := self._versions.last()):
            raise FileNotFoundError(f"no model was saved at {self.root}")
        return self._versions.path(version)
