"""Streaming upserts of JSON records into a keyed table."""

from pyspark.sql import DataFrame

from curbline.ingest.records import KEY_BUCKETS, KeyedTable
from curbline.schemas import Schema
from curbline.sinks.warehouse import Warehouse
from curbline.sources.json_records import expand_payload
from curbline.streaming.runner import StreamJob, foreach_batch_job


def upsert_records(
    records_df: DataFrame,
    schema: Schema,
    key_col: str,
    warehouse: Warehouse,
    table_name: str,
    num_buckets: int = KEY_BUCKETS,
) -> StreamJob:
    """Build a job that upserts each batch into ``table_name``, keeping the latest record per key.

    The latest record is determined by ``load_no`` and ``record_no``, so stale out-of-order
    records and replayed batches leave the table unchanged.
    """
    table = KeyedTable(warehouse, table_name, key_col, num_buckets)
    return foreach_batch_job(
        expand_payload(records_df, schema), warehouse, table_name, table.merge
    )
