"""Expected-result SQL (DuckDB dialect) stating what the trip fact holds.

These common table expressions restate, in plain SQL over the landing tables
(``yellow_trips``, ``green_trips``, ``payment_types``, ``taxi_zones``), the
rows the Spark jobs produce: silver rows, staged and aligned rows, the
deduplicated unified trips and the zone-labelled fact. Tests run them in
DuckDB and compare with the Spark results; the library never executes them.
"""

from __future__ import annotations

import re

# Year and month of a row's file, from the `_tripdata_YYYY-MM` part of its name.
FILE_YEAR_SQL = r"CAST(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) AS INTEGER)"
FILE_MONTH_SQL = r"CAST(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) AS INTEGER)"
SERVICE_SQL = r"regexp_extract(source_file, '([^/]+)_tripdata[^/]*$', 1)"
IN_WINDOW_SQL = (
    "{ts} >= make_timestamp({y}, {m}, 1, 0, 0, 0) "
    "AND {ts} < make_timestamp({y}, {m}, 1, 0, 0, 0) + INTERVAL 1 MONTH"
)


def in_window_sql(ts: str) -> str:
    return IN_WINDOW_SQL.format(ts=ts, y=FILE_YEAR_SQL, m=FILE_MONTH_SQL)


# Silver yellow rows of every file month: in-window, renamed, tagged.
YELLOW_SILVER_SQL = f"""
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       payment_type, fare_amount, extra AS surcharge_amount, mta_tax,
       tip_amount AS creditcard_tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee, {SERVICE_SQL} AS taxi_type,
       {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month
FROM yellow_trips
WHERE {in_window_sql('tpep_pickup_datetime')}
"""

# Silver green rows of every file month.
GREEN_SILVER_SQL = f"""
SELECT VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, RatecodeID,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count,
       trip_distance, fare_amount, extra AS surcharge_amount, mta_tax,
       tip_amount AS creditcard_tip_amount, tolls_amount, CAST(ehail_fee AS DOUBLE) AS ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge,
       {SERVICE_SQL} AS taxi_type, {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month
FROM green_trips
WHERE {in_window_sql('lpep_pickup_datetime')}
"""

_STAGED_HEAD = """
       CAST(round(vendor_id) AS BIGINT) AS vendor_id,
       CAST(round(RatecodeID) AS BIGINT) AS rate_code_id,
       CAST(round(pickup_location_id) AS BIGINT) AS pickup_location_id,
       CAST(round(dropoff_location_id) AS BIGINT) AS dropoff_location_id,
       pickup_datetime, dropoff_datetime, CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
       CAST(round(passenger_count) AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance"""

# Staged yellow rows (typed, vendor known).
YELLOW_STAGED_SQL = f"""
SELECT {_STAGED_HEAD},
       fare_amount, surcharge_amount, mta_tax, creditcard_tip_amount, tolls_amount,
       improvement_surcharge, total_amount, CAST(round(payment_type) AS BIGINT) AS payment_type,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       CAST(Airport_fee AS DOUBLE) AS airport_fee, taxi_type, congestion_surcharge
FROM yellow_silver WHERE vendor_id IS NOT NULL
"""

# Staged green rows.
GREEN_STAGED_SQL = f"""
SELECT {_STAGED_HEAD},
       CAST(round(trip_type) AS BIGINT) AS trip_type,
       fare_amount, surcharge_amount, mta_tax, creditcard_tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, CAST(round(payment_type) AS BIGINT) AS payment_type,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, taxi_type,
       congestion_surcharge
FROM green_silver WHERE vendor_id IS NOT NULL
"""

# The two services aligned to 22 columns and stacked.
UNION_ROWS_SQL = """
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       fare_amount, surcharge_amount, mta_tax, creditcard_tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, pickup_month,
       CAST(0.0 AS DOUBLE) AS airport_fee, taxi_type
FROM green_staged
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       CAST(1 AS BIGINT) AS trip_type, fare_amount, surcharge_amount, mta_tax,
       creditcard_tip_amount, tolls_amount, CAST(0.0 AS DOUBLE) AS ehail_fee,
       improvement_surcharge, total_amount, payment_type, pickup_month, airport_fee, taxi_type
FROM yellow_staged
"""

# Payment defaulted to 5 and labelled.
LABELLED_SQL = """
SELECT u.* REPLACE (coalesce(u.payment_type, 5) AS payment_type),
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM union_rows u LEFT JOIN payment_types p ON coalesce(u.payment_type, 5) = p.payment_type
"""

# One row per trip key: earliest drop-off, then every union column ascending, NULL first.
DEDUPED_SQL = """
SELECT * FROM labelled
QUALIFY row_number() OVER (
  PARTITION BY vendor_id, pickup_datetime, pickup_location_id, taxi_type
  ORDER BY dropoff_datetime ASC NULLS FIRST, vendor_id ASC NULLS FIRST,
           rate_code_id ASC NULLS FIRST, pickup_location_id ASC NULLS FIRST,
           dropoff_location_id ASC NULLS FIRST, pickup_datetime ASC NULLS FIRST,
           store_and_fwd_flag ASC NULLS FIRST, passenger_count ASC NULLS FIRST,
           trip_distance ASC NULLS FIRST, trip_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST,
           surcharge_amount ASC NULLS FIRST, mta_tax ASC NULLS FIRST,
           creditcard_tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST,
           ehail_fee ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST,
           total_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST,
           pickup_month ASC NULLS FIRST, airport_fee ASC NULLS FIRST, taxi_type ASC NULLS FIRST
) = 1
"""

TRIP_ID_SQL = """md5(concat_ws('-',
       coalesce(CAST(vendor_id AS VARCHAR), '<null>'),
       coalesce(CAST(pickup_datetime AS VARCHAR), '<null>'),
       coalesce(CAST(pickup_location_id AS VARCHAR), '<null>'),
       coalesce(CAST(taxi_type AS VARCHAR), '<null>')))"""

# Deduplicated trips with their surrogate id, in unified column order.
UNIFIED_SQL = f"""
SELECT {TRIP_ID_SQL} AS trip_id, vendor_id, rate_code_id, pickup_location_id,
       dropoff_location_id, pickup_datetime, dropoff_datetime, pickup_month, store_and_fwd_flag,
       passenger_count, trip_distance, trip_type, taxi_type, fare_amount, surcharge_amount,
       mta_tax, creditcard_tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, airport_fee, payment_type, payment_type_description
FROM deduped
"""

# The fact: unified trips with pickup and drop-off zone labels.
FACT_SQL = """
SELECT u.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM unified u
LEFT JOIN taxi_zones pz ON u.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON u.dropoff_location_id = dz.locationid
"""

def trip_fact_ctes(yellow: str | None = "yellow_trips", green: str | None = "green_trips",
                   prefix: str = "", lead: str = "WITH") -> str:
    """The fact's stages as CTEs over the given raw table expressions.

    CTE names get ``prefix`` so two chains (say the stored fact and a
    redelivered batch) can live in one query; a service given as None is
    left out of the union.
    """
    names = ["yellow_silver", "green_silver", "yellow_staged", "green_staged", "union_rows",
             "labelled", "deduped", "unified", "fact"]

    def ren(sql: str) -> str:
        for n in names:
            sql = re.sub(rf"\b{n}\b", prefix + n, sql)
        return sql

    parts = []
    if yellow:
        parts += [f"{prefix}yellow_silver AS ({YELLOW_SILVER_SQL.replace('FROM yellow_trips', f'FROM {yellow}')})",
                  f"{prefix}yellow_staged AS ({ren(YELLOW_STAGED_SQL)})"]
    if green:
        parts += [f"{prefix}green_silver AS ({GREEN_SILVER_SQL.replace('FROM green_trips', f'FROM {green}')})",
                  f"{prefix}green_staged AS ({ren(GREEN_STAGED_SQL)})"]
    halves = UNION_ROWS_SQL.split("UNION ALL")
    union = " UNION ALL ".join(h for h, keep in zip(halves, (green, yellow)) if keep)
    parts += [f"{prefix}union_rows AS ({ren(union)})",
              f"{prefix}labelled AS ({ren(LABELLED_SQL)})",
              f"{prefix}deduped AS ({ren(DEDUPED_SQL)})",
              f"{prefix}unified AS ({ren(UNIFIED_SQL)})",
              f"{prefix}fact AS ({ren(FACT_SQL)})"]
    return f"{lead}\n" + ",\n".join(parts) + "\n"


# Every stage as a named CTE; append a final SELECT to use them.
TRIP_FACT_CTES = trip_fact_ctes()

# The stored fact's rows.
TRIP_FACT_SQL = TRIP_FACT_CTES + "SELECT * FROM fact"
