"""Staging models as persistent catalog views that reflect the current raw tables in any session.

The catalog stores views as SQL text, so the ``staging`` logic is reimplemented here in SQL using
the same column lists. Tests verify that both implementations match.
"""

from curbline.functions.codes import OTHER_PAYMENT, PAYMENT_TYPES
from curbline.functions.numbers import AMOUNT_TYPE
from curbline.plans.staging import (
    CHARGES,
    FHV_YEAR,
    TAXI_COLUMNS,
    TRIP_KEY,
    YELLOW_CONSTANTS,
)
from curbline.schemas import FHV, YELLOW, Service
from curbline.sinks.warehouse import Warehouse

_LOCATION_COLUMNS = (
    "pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid"
)


def _trip_key_sql(provider_col: str) -> str:
    return f"concat_ws('|', coalesce(string(pickup_datetime), ''), string({provider_col})) AS tripid"


def _cast_amounts_sql(*columns: str) -> str:
    return ", ".join(f"try_cast({name} AS {AMOUNT_TYPE}) AS {name}" for name in columns)


def _clean_column_sql(name: str, service: Service) -> str:
    dtype = TAXI_COLUMNS[name]
    source_exprs = {
        "pickup_datetime": service.pickup_column,
        "dropoff_datetime": service.dropoff_column,
    }
    if service == YELLOW:
        source_exprs |= YELLOW_CONSTANTS
    value = f"try_cast({source_exprs.get(name, name)} AS {dtype})"
    return (
        f"if(abs({value}) < double('inf'), {value}, NULL)"
        if dtype == "double"
        else value
    )


def _taxi_view_sql(service: Service, raw_table: str) -> str:
    columns = list(TAXI_COLUMNS)[: list(TAXI_COLUMNS).index("trip_type") + 1]
    select_list = ", ".join(
        f"{_clean_column_sql(name, service)} AS {name}" for name in columns
    )
    order_by = ", ".join(
        f"{name} NULLS LAST" for name in columns if name not in TRIP_KEY
    )
    payment_cases = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items()
    )
    return f"""
        SELECT {_trip_key_sql("vendorid")}, vendorid, ratecodeid, {_LOCATION_COLUMNS},
               pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count,
               {_cast_amounts_sql("trip_distance")}, trip_type, {_cast_amounts_sql(*CHARGES, "total_amount")},
               coalesce(payment_type, 0) AS payment_type,
               CASE payment_type {payment_cases} ELSE '{OTHER_PAYMENT}' END AS payment_type_description
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY pickup_datetime, vendorid ORDER BY {order_by}) AS copy_no
              FROM (SELECT {select_list} FROM {raw_table})
              WHERE vendorid IS NOT NULL)
        WHERE copy_no = 1
    """


def _for_hire_view_sql(raw_table: str) -> str:
    return f"""
        SELECT {_trip_key_sql("dispatching_base_num")}, dispatching_base_num,
               try_cast(sr_flag AS {AMOUNT_TYPE}) AS is_shared, affiliated_base_number,
               {_LOCATION_COLUMNS}, pickup_datetime, dropoff_datetime
        FROM {raw_table}
        WHERE pickup_datetime >= TIMESTAMP_NTZ '{FHV_YEAR}-01-01 00:00:00'
          AND pickup_datetime < TIMESTAMP_NTZ '{FHV_YEAR + 1}-01-01 00:00:00'
    """


def store_staging_view(
    warehouse: Warehouse, service: Service, raw_table: str, row_limit: int | None = None
) -> str:
    """Create or replace a service's staging view over a catalog table, and return its name."""
    query = (
        _for_hire_view_sql(raw_table)
        if service == FHV
        else _taxi_view_sql(service, raw_table)
    )
    view_name = f"stg_{service.table}"
    warehouse.replace_view(
        view_name, f"{query} LIMIT {row_limit}" if row_limit else query
    )
    return view_name
