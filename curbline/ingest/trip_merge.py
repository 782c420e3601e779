"""A deduplicated trip table maintained by incremental upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull, month, year

from curbline.plans.staging import TAXI_COLUMNS, TRIP_KEY, clean_taxi_trips
from curbline.sinks.appends import AppendTable
from curbline.sinks.snapshots import SnapshotTable
from curbline.sinks.warehouse import Warehouse

_TIE_BREAKERS = [name for name in TAXI_COLUMNS if name not in (*TRIP_KEY, "file_month")]


class MergedTrips:
    """A table with one row per service, vendor and pickup time, taken from the latest monthly file.

    The table is partitioned by pickup month, so a load rewrites only the affected months.
    Rows with a null key are quarantined in ``<name>_set_aside``.
    """

    def __init__(self, warehouse: Warehouse, name: str = "merged_trips"):
        pickup_month = year("pickup_datetime") * 100 + month("pickup_datetime")
        self.table = SnapshotTable(warehouse, name, slice_by=pickup_month)
        self.set_aside = AppendTable(warehouse, f"{name}_set_aside")

    def merge(self, batch: DataFrame, load_no: int) -> None:
        """Upsert taxi trips that have the ``normalize_trips`` schema. The merge is idempotent."""
        trips = clean_taxi_trips(batch)
        has_key = isnotnull("vendorid") & isnotnull("pickup_datetime")
        self.set_aside.append(trips.filter(~has_key), load_no)
        self.table.merge(
            trips.filter(has_key), TRIP_KEY, [desc("file_month"), *_TIE_BREAKERS]
        )
