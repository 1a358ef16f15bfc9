"""Trips under way at once, on a made-up day with ties, trips past midnight and odd drop-offs."""

import datetime as dt

from farebox.operators.fleet import peak_in_progress


def test_peaks_past_midnight(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 5, day, hour, minute)
    trips = [(at(1, 10), at(1, 11)), (at(1, 11), at(1, 12)),  # one ends as the other begins
             (at(1, 23), at(2, 1)), (at(1, 23, 30), at(2, 0)), (at(1, 22), at(2, 2)),
             (at(2, 5), at(2, 6)), (at(2, 5, 30), at(2, 7)),
             (at(3, 0), at(4, 0)), (at(6, 9), at(6, 9)), (at(6, 9), None), (at(6, 9), at(8, 9))]
    frame = spark.createDataFrame([("yellow", *t) for t in trips],
                                  "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in peak_in_progress(frame).collect())
    assert got == [(dt.date(2024, 5, 1), 3, at(1, 23, 30)), (dt.date(2024, 5, 2), 2, at(2, 0)), (dt.date(2024, 5, 3), 1, at(3, 0))]
