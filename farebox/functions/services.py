"""Per-service layouts, described as data.

Each service (yellow, green) differs only in its time-column prefix, a few
service-only columns and the defaults it receives when both services are
brought to one schema. A third service is one more ``ServiceSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw-to-canonical renames, matched case-insensitively. The pickup and drop-off
# times are resolved separately (lpep_* where present, else tpep_*).
CANONICAL_RENAMES = {
    "vendorid": "vendor_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "extra": "surcharge_amount",
    "tip_amount": "creditcard_tip_amount",
}

# Time columns, in order of preference.
PICKUP_CANDIDATES = ("lpep_pickup_datetime", "tpep_pickup_datetime")
DROPOFF_CANDIDATES = ("lpep_dropoff_datetime", "tpep_dropoff_datetime")
# Whose files have which of them.
SERVICE_BY_PICKUP = {"lpep_pickup_datetime": "green", "tpep_pickup_datetime": "yellow"}

# Silver types of the columns every service shares (canonical names).
_SHARED_SILVER_TYPES = {
    "vendor_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "surcharge_amount": "double",
    "mta_tax": "double",
    "creditcard_tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# The 22 columns both services share after alignment, in this order. The
# deduplication tie-break follows the same order.
UNION_COLUMNS = (
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "surcharge_amount", "mta_tax",
    "creditcard_tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "pickup_month", "airport_fee", "taxi_type",
)

UNION_TYPES = {
    "vendor_id": "bigint", "rate_code_id": "bigint", "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint", "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz", "store_and_fwd_flag": "string",
    "passenger_count": "bigint", "trip_distance": "double", "trip_type": "bigint",
    "fare_amount": "double", "surcharge_amount": "double", "mta_tax": "double",
    "creditcard_tip_amount": "double", "tolls_amount": "double", "ehail_fee": "double",
    "improvement_surcharge": "double", "total_amount": "double", "payment_type": "bigint",
    "pickup_month": "date", "airport_fee": "double", "taxi_type": "string",
}

# Natural key of a trip: two rows with these values describe the same trip.
TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "taxi_type")
# The same key in the column order reports list it.
TRIP_KEY_REPORT_ORDER = ("taxi_type", "vendor_id", "pickup_datetime", "pickup_location_id")

# Columns of the stored trip fact, in order.
FACT_COLUMNS = (
    "trip_id", "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "pickup_month", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "taxi_type", "fare_amount",
    "surcharge_amount", "mta_tax", "creditcard_tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "airport_fee", "payment_type",
    "payment_type_description", "pickup_borough", "pickup_zone", "dropoff_borough",
    "dropoff_zone",
)
# The unified trip set: the fact without the zone labels.
UNIFIED_COLUMNS = FACT_COLUMNS[:24]


@dataclass(frozen=True)
class ServiceSpec:
    """How one service's files look and how they are staged.

    ``silver_types`` maps canonical silver names to their types; raw columns
    are matched to them case-insensitively and cast, so a file that spells a
    column differently or stores it with another type still lands the same.
    ``staged`` lists the staged columns in order as (name, silver source, kind).
    ``align_defaults`` fills the union columns this service does not have.
    """

    name: str
    silver_types: dict
    staged: tuple
    align_defaults: dict = field(default_factory=dict)


def _staged(*service_cols: tuple) -> tuple:
    head = (
        ("vendor_id", "vendor_id", "long"),
        ("rate_code_id", "RatecodeID", "long"),
        ("pickup_location_id", "pickup_location_id", "long"),
        ("dropoff_location_id", "dropoff_location_id", "long"),
        ("pickup_datetime", "pickup_datetime", "ts"),
        ("dropoff_datetime", "dropoff_datetime", "ts"),
        ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
        ("passenger_count", "passenger_count", "long"),
        ("trip_distance", "trip_distance", "double"),
    )
    return head + tuple(service_cols)


YELLOW = ServiceSpec(
    name="yellow",
    silver_types={**_SHARED_SILVER_TYPES, "Airport_fee": "double"},
    staged=_staged(
        ("fare_amount", "fare_amount", "double"),
        ("surcharge_amount", "surcharge_amount", "double"),
        ("mta_tax", "mta_tax", "double"),
        ("creditcard_tip_amount", "creditcard_tip_amount", "double"),
        ("tolls_amount", "tolls_amount", "double"),
        ("improvement_surcharge", "improvement_surcharge", "double"),
        ("total_amount", "total_amount", "double"),
        ("payment_type", "payment_type", "long"),
        ("pickup_month", "pickup_datetime", "month"),
        ("airport_fee", "Airport_fee", "double"),
        ("taxi_type", "taxi_type", "string"),
        ("congestion_surcharge", "congestion_surcharge", "double"),
    ),
    align_defaults={"trip_type": 1, "ehail_fee": 0.0},
)

GREEN = ServiceSpec(
    name="green",
    silver_types={**_SHARED_SILVER_TYPES, "ehail_fee": "double", "trip_type": "double"},
    staged=_staged(
        ("trip_type", "trip_type", "long"),
        ("fare_amount", "fare_amount", "double"),
        ("surcharge_amount", "surcharge_amount", "double"),
        ("mta_tax", "mta_tax", "double"),
        ("creditcard_tip_amount", "creditcard_tip_amount", "double"),
        ("tolls_amount", "tolls_amount", "double"),
        ("ehail_fee", "ehail_fee", "double"),
        ("improvement_surcharge", "improvement_surcharge", "double"),
        ("total_amount", "total_amount", "double"),
        ("payment_type", "payment_type", "long"),
        ("pickup_month", "pickup_datetime", "month"),
        ("taxi_type", "taxi_type", "string"),
        ("congestion_surcharge", "congestion_surcharge", "double"),
    ),
    align_defaults={"airport_fee": 0.0},
)

SERVICES = {"yellow": YELLOW, "green": GREEN}


def service_spec(name: str) -> ServiceSpec:
    try:
        return SERVICES[name]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}")
