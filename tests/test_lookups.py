"""Lookups read from CSV keep text codes as text and get declared types."""

import os
import tempfile

from farebox.sources.lookups import dim_zone, load_payment_lookup, load_zone_lookup


def test_zone_csv_keeps_text_codes(spark):
    folder = tempfile.mkdtemp(prefix="farebox-csv-")
    path = os.path.join(folder, "zones.csv")
    # Made-up zone rows for the test, shaped like a published zone lookup.
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n'
                '1,"Westbrook","Yarrow Junction","Outer Zone"\n'
                '264,"Unknown","NV","N/A"\n'
                '265,"N/A","NA","N/A"\n'
                '266,"Eastmere",,"Outer Zone"\n')
    zones = load_zone_lookup(spark, path)
    assert [f.dataType.simpleString() for f in zones.schema.fields] == ["bigint", "string", "string", "string"]
    rows = {r[0]: tuple(r[1:]) for r in zones.collect()}
    assert rows[264] == ("Unknown", "NV", "N/A")
    assert rows[265] == ("N/A", "NA", "N/A")
    assert rows[266] == ("Eastmere", None, "Outer Zone")
    assert dim_zone(zones).columns == ["location_id", "borough", "zone", "service_zone"]


def test_payment_csv_types(spark):
    folder = tempfile.mkdtemp(prefix="farebox-csv-")
    path = os.path.join(folder, "payments.csv")
    with open(path, "w") as f:
        f.write("payment_type,description\n1,Credit card\n5,Unknown\n")
    rows = load_payment_lookup(spark, path).collect()
    assert [(r[0], r[1]) for r in rows] == [(1, "Credit card"), (5, "Unknown")]
