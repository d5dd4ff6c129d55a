from fleetlens.sources.locations import scan_locations

# Location lines are made up for the test; the labels in fields 0 and 2 are placeholders.
LINES = [
    ("lat,48.137,lon,11.575", (48.137, 11.575)),
    ("lat, 48.150 ,lon, 11.580,extra", (48.15, 11.58)),
    ("lat,48.1,lon", (48.1, None)),
    ("lat,north,lon,11.5", (None, 11.5)),
    ("", (None, None)),
    ("P1,52.5,Z01,13.4\r", (52.5, 13.4)),
    ("# id,lat,zone,lon", (None, None)),
    ("P2,52,5,Z01,13.4", (52.0, None)),
    ("P3,n/a,Z00,13.4", (None, 13.4)),
    ("P4,-1.5e1,Z00,+2", (-15.0, 2.0)),
]


def test_scan_lines(spark):
    df = spark.createDataFrame([(i + 1, line) for i, (line, _) in enumerate(LINES)], "line_no bigint, line string")
    rows = {r["line_no"]: (r["latitude"], r["longitude"]) for r in scan_locations(df).collect()}
    for i, (line, expected) in enumerate(LINES):
        assert rows[i + 1] == expected, line


def test_raw_location_file(spark, scratch):
    import os

    from fleetlens.sources.tables import read_location_file

    path = os.path.join(scratch, "locations.txt")
    with open(path, "w") as f:
        f.write("\n".join(line for line, _ in LINES) + "\n")
    rows = read_location_file(spark, path).orderBy("line_no").collect()
    # The text reader ends a line at "\r\n" too, so a carriage return before the newline is dropped.
    assert [(r["line_no"], r["line"]) for r in rows] == [(i + 1, line.rstrip("\r"))
                                                         for i, (line, _) in enumerate(LINES)]
