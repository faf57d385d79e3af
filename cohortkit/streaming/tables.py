"""Tables kept by streaming jobs, safe against replayed micro-batches.

``foreachBatch`` may run a batch again after a failure, with the same batch
id and the same rows.  Each table therefore writes batch ``n``'s result to a
folder named after ``n`` (overwriting any earlier attempt), and a batch reads
only what batches before ``n`` committed.  A replay recomputes the same result
from the same inputs, so a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None only if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedTable:
    """A keyed table rewritten whole by each batch, one folder per batch id.

    A small commit log (one row per committed batch) names the current
    version; readers take the highest committed id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, batch_id: int) -> str:
        return f"{self.root}/version-{batch_id:012d}"

    def _log(self) -> DataFrame | None:
        return _read_or_none(self.spark, f"{self.root}/commits")

    def latest_id(self, before: int | None = None) -> int | None:
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.filter(F.col(BATCH) < before)
        return log.agg(F.max(BATCH)).first()[0]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as committed by the last batch before ``before`` (default: all)."""
        latest = self.latest_id(before)
        return None if latest is None else self.spark.read.parquet(self._version_path(latest))

    def commit(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._version_path(batch_id))
        (self.spark.createDataFrame([(batch_id,)], f"{BATCH} long")
         .write.mode("append").parquet(f"{self.root}/commits"))


class SeenKeys:
    """Keys (such as person and version) already seen by earlier batches.

    Each batch writes the keys it saw first to its own folder; the keys seen
    before batch ``n`` are the folders of smaller ids.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def before(self, batch_id: int) -> DataFrame | None:
        seen = _read_or_none(self.spark, self.root)
        if seen is None:
            return None
        return seen.filter(F.col(BATCH) < batch_id).select(*self.keys)

    def new_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose keys no earlier batch saw.

        The seen keys grow with the feed, so they are merged rather than broadcast.
        """
        seen = self.before(batch_id)
        return batch if seen is None else batch.join(seen.hint("merge"), self.keys, "left_anti")

    def record(self, new_keys: DataFrame, batch_id: int) -> None:
        new_keys.select(*self.keys).write.mode("overwrite").parquet(
            f"{self.root}/{BATCH}={batch_id}")
