import datetime as dt

from stationseries.sources.tables import DAILY_OBS


def daily_frame(spark, rows, file_id=1, station_id=10):
    """rows: (date_raw, T, Tmax, Tmin, RH, Precipitation) in file order."""
    data = [(station_id, file_id, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, DAILY_OBS)


def dated_rows(start, values):
    """values: (T, Tmax, Tmin, RH, P) per consecutive day from ``start``; dates as dd-mm-yy text."""
    out = []
    for i, v in enumerate(values):
        d = start + dt.timedelta(days=i)
        out.append((d.strftime("%d-%m-%y"), *[None if x is None else float(x) for x in v]))
    return out


def by_key(df, key="row_pos"):
    return {r[key]: r for r in df.collect()}
