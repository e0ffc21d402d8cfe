"""Incrementally ingest a raw folder, using a ledger to process each file version exactly once."""

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from vigilake.plans.ingest import RunCounts
from vigilake.plans.ledger import Ledger
from vigilake.sources.catalog import Catalog
from vigilake.sources.deliveries import BYTES_PER_BATCH, as_uploads, from_paths
from vigilake.sources.folders import Folder
from vigilake.sources.raw_files import MODIFIED_DURING_READ_ERROR, list_files
from vigilake.sources.scratch import scratch_scope
from vigilake.sources.zones import Zones

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "object_key string, version_no int, size_bytes bigint, modified_ns bigint, file_id bigint, status string, "
    "valid_records bigint, invalid_records bigint"
)

_MAX_ATTEMPTS = 3


class FolderSweep:
    """Detects and ingests new or modified files in a folder.

    A file is considered modified if its size or modification time differs from its latest ledger entry, regardless
    of its name, age or content. Records from earlier versions remain in the zones. Files must appear atomically,
    as on an object store or through a rename from outside the folder. If a `catalog` is given, it is updated
    after each batch. `options` are passed to `validate_deliveries`.
    """

    def __init__(
        self,
        raw_path: str,
        zones: Zones,
        ledger_path: str,
        catalog: Catalog | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
        **options,
    ):
        self.ledger = Ledger(zones, ledger_path, LEDGER_SCHEMA, catalog)
        self._raw = Folder(zones.spark, raw_path)
        self._bytes_per_batch = bytes_per_batch
        self._options = options

    def run(self) -> list[RunCounts]:
        """Scan the folder once, ingest in batches of about `bytes_per_batch`, and return the counts per batch."""
        for _ in range(_MAX_ATTEMPTS - 1):
            try:
                return self._attempt()
            except PySparkException as error:
                if MODIFIED_DURING_READ_ERROR not in str(error):
                    raise
                log.warning(
                    "A file %s; nothing of its batch was stored, and the sweep starts over",
                    MODIFIED_DURING_READ_ERROR,
                )
        return self._attempt()

    def _attempt(self) -> list[RunCounts]:
        with scratch_scope():
            batches = from_paths(self._new_versions(), self._bytes_per_batch)
            return [self.ledger.ingest(batch, **self._options) for batch in batches]

    def _new_versions(self) -> DataFrame:
        version = struct("size_bytes", "modified_ns")
        latest = F.max(struct("version_no", version.alias("version"))).alias("latest")
        files = as_uploads(
            list_files(self._raw.spark, self._raw.literal()), self._raw.qualified()
        )
        return (
            files.join(
                self.ledger.settled().groupBy("object_key").agg(latest),
                "object_key",
                "left",
            )
            .filter(~version.eqNullSafe(col("latest.version")))
            .select(
                *files.columns,
                (zeroifnull("latest.version_no") + 1).alias("version_no"),
            )
        )
