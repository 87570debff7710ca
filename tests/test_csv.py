from pyspark.sql import functions as F

from stationseries.sources import csv_deliveries
from stationseries.sources.tables import CSV_LINES, OBS_FILES


def _lines(spark, files):
    rows = [(fid, i, line) for fid, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, CSV_LINES)


def test_parse_binds_by_name_and_nulls_tokens(spark):
    # made-up deliveries for the test, with junk fields, quotes and a trailing carriage return
    lines = _lines(spark, {
        1: ["DATE,T,Tmax,Tmin,RH,Precipitation", "01-01-01,10.5,14.0,7.0,71,0.0", "2-1-01,,13.0,6.0,NA,",
            '03-01-01, 9.0 ,5.0,"6.5",nan,2.25\r', "04-01-01,err,-,inf,1e2,N/A", ""],
        2: ["Station,Precipitation,RH,T,Tmin,Tmax,DATE", "x,1.5,80,3,1,5,05-05-50"],
        3: ["DATE,T,Tmax,Tmin,Precipitation", "01-01-50,1,2,0,0"],
        4: ["DATE,T,Tmax,Tmin,RH,Precipitation,Wind"],
    })
    files = spark.createDataFrame([(f, 10 * f, "f.csv", None, "s") for f in (1, 2, 3, 4)], OBS_FILES)
    got = {(r.file_id, r.row_pos): r for r in csv_deliveries.parse_deliveries(lines, files).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0)]
    r = got[(1, 1)]
    assert (r.date_raw, r.T, r.Tmax, r.RH, r.Precipitation) == ("2-1-01", None, 13.0, None, None)
    r = got[(1, 2)]
    assert (r.T, r.Tmin, r.RH, r.Precipitation) == (9.0, 6.5, None, 2.25)
    r = got[(1, 3)]
    assert (r.T, r.Tmax, r.Tmin, r.RH) == (None, None, None, 100.0)
    r = got[(2, 0)]
    assert (r.station_id, r.date_raw, r.T, r.Tmax, r.Tmin, r.RH, r.Precipitation) == (20, "05-05-50", 3.0, 5.0, 1.0, 80.0, 1.5)

    checks = {r.file_id: r for r in csv_deliveries.header_validation(lines).collect()}
    assert (checks[1].missing, checks[1].n_extra, checks[1].n_data_lines, checks[1].valid) == ("", 0, 4, True)
    assert (checks[2].n_extra, checks[2].valid) == (1, True)
    assert (checks[3].missing, checks[3].valid) == ("RH", False)
    assert (checks[4].n_data_lines, checks[4].n_extra) == (0, 1)
    assert csv_deliveries.header_validation(lines).filter(F.col("n_extra").isNull()).count() == 0
