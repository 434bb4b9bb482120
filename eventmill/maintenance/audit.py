"""Validate the row consistency of a silver table during merges and rewrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.events import ARRIVAL_ORDER
from eventmill.ingest.merge import new_events
from eventmill.maintenance.files import live_files, retired_files
from eventmill.sources.tables import Table
from eventmill.sources.workspace import checkpoint


class SilverAudit:
    """Reconcile a table against its ``original`` rows plus the inserts from ``decoded`` messages."""

    def __init__(self, original: DataFrame, decoded: DataFrame):
        self._original = original.select("event_id")
        incoming_events = checkpoint(decoded.select("event_id", *ARRIVAL_ORDER))
        self._inserts = checkpoint(new_events(incoming_events, self._original))

    def check(self, silver: Table, consumed: DataFrame) -> DataFrame:
        """Return a one-row audit summary of ``silver`` after it ingests the last ``consumed`` message.

        ``consistent`` compares sums of event ID hashes. This avoids a shuffle and, unlike a row
        count, also detects a missing row that is masked by a duplicate.
        """
        arrival_key = F.struct(*ARRIVAL_ORDER)
        side = F.col("side")
        expected_inserts = self._inserts.filter(
            arrival_key <= consumed.agg(F.max(arrival_key)).scalar()
        )
        expected = self._original.union(expected_inserts.select("event_id")).withColumn(
            "side", F.lit(-1)
        )
        actual = silver.read().select("event_id", F.lit(1).alias("side"))
        checksum_diff = F.sum(F.xxhash64("event_id").cast("decimal(28, 0)") * side)
        totals = actual.union(expected).agg(
            F.count_if(side > 0).alias("row_count"),
            F.count_if(side < 0).alias("expected_rows"),
            F.coalesce(checksum_diff == 0, F.lit(True)).alias("consistent"),
        )
        return totals.withColumns(
            {
                "live_files": live_files(silver).agg(F.count("*")).scalar(),
                "retired_files": retired_files(silver).agg(F.count("*")).scalar(),
            }
        )
