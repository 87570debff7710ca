"""An instability score for each daily line as it arrives, from nothing but the lines before it.

The published index needs the whole file: its normals, its bounds and the century of its dates. The live
score has the same components and weights, with

* normals that are the means of T and RH over the lines so far on that day of the year, this one included;
* bounds that are the least and greatest raw index so far, so the first line has no score;
* windows over the lines in the order of the file, which all look back only;
* of the two dates that a two-digit year can mean, the one closer to the line before.

A score never changes once given. What a file's next lines need is kept as state of the stream: its last
lines, sums for each day of the year, and the bounds. So a restart goes on where the stream stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stationseries.functions.dates import with_date_candidates
from stationseries.functions.measures import air_mass, finite_or_null, saturation_vapor_pressure
from stationseries.operators import index
from stationseries.operators.observations import repair_row_local
from stationseries.sources.tables import DAILY_OBS, MEASURES

SCORES = "station_id long, file_id long, row_pos long, date date, cii_raw double, live_score double"
STATE = "last_pos long, last_day long, low double, high double, absent array<long>, recent array<double>, normals array<double>"
#: The measures that windows look back on, and over how many lines before the current one.
RECENT = ("T", "RH", "Precipitation", "temp_range", "e_sat")
BACK = 29
DAYS_OF_YEAR = 366
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SeriesState(NamedTuple):
    """What is known of a file after its line last_pos; arrays are stored flat."""

    last_pos: int = -1
    last_day: int | None = None
    low: float = np.inf
    high: float = -np.inf
    absent: list[int] = []
    recent: list[float] = []
    normals: list[float] = [0.0] * (4 * DAYS_OF_YEAR)


def _frames(x: np.ndarray, n: int) -> np.ndarray:
    """For each value the n values up to it, NaN where the series has not begun."""
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([np.full(n - 1, np.nan), x]), n)


def _spread(x: np.ndarray, n: int) -> np.ndarray:
    frames = _frames(x, n)
    # Taken from the first value, equal values have a spread of exactly zero.
    return (frames - frames[:, :1]).std(axis=1, ddof=1)


def _lag(x: np.ndarray, n: int = 1) -> np.ndarray:
    return _frames(x, n + 1)[:, 0]


def _correlation(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The correlation of the last n pairs; zero if one is missing or all values are equal."""
    a, b = (frames - frames[:, :1] for frames in (_frames(x, n), _frames(y, n)))
    together = ((a - a.mean(axis=1, keepdims=True)) * (b - b.mean(axis=1, keepdims=True))).sum(axis=1) / (n - 1)
    spread = _spread(x, n) * _spread(y, n)
    return np.nan_to_num(np.divide(together, spread, out=np.zeros(len(x)), where=spread > 0))


def window_terms(recent: pd.DataFrame) -> dict[str, np.ndarray]:
    """The trailing signals of the index for consecutive lines of one file."""
    t, rh, rain, temp_range, e_sat = (recent[c].to_numpy() for c in RECENT)
    vpd = e_sat - e_sat * (rh / 100)
    mass = air_mass(t, rh)
    mean3 = _frames(t, 3).mean(axis=1)
    correlation = _correlation(t, rh, 10)
    wet = rain > 0.5
    return {
        "t_sd7": _spread(t, 7), "t_shock": abs(t - _lag(t)), "t_gradient": abs(mean3 - _lag(mean3, 3)),
        "range_anomaly": abs(temp_range - np.median(_frames(temp_range, BACK + 1), axis=1)),
        "rh_sd7": _spread(rh, 7), "rh_shock": abs(rh - _lag(rh)), "vpd_sd3": _spread(np.where(np.isfinite(vpd), vpd, np.nan), 3),
        "precip_sd7": _spread(rain, 7), "wet_switch": (wet != np.append(False, wet[:-1])).astype(float),
        "air_mass_shock": abs(mass - _lag(mass)), "air_mass_sd5": _spread(mass, 5),
        "corr_breakdown": abs(correlation - _lag(correlation, 5)), "front_proxy": abs(t - _lag(t) + (rh - _lag(rh)) * 0.1),
    }


def _anomaly(x: np.ndarray, doy: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The distance of each value from the mean so far of its day of the year; adds the values to the sums."""
    known = pd.DataFrame({"x": np.nan_to_num(x), "n": ~np.isnan(x)}).groupby(doy).cumsum()
    total, n = sums[doy] + known["x"].to_numpy(), counts[doy] + known["n"].to_numpy()
    np.add.at(sums, doy, np.nan_to_num(x))
    np.add.at(counts, doy, ~np.isnan(x))
    return abs(x - np.divide(total, n, out=np.full(len(x), np.nan), where=n > 0))


def _days(early: np.ndarray, late: np.ndarray, last: int | None) -> np.ndarray:
    days = []
    for a, b in zip(early.tolist(), late.tolist()):
        last = b if last is not None and abs(b - last) < abs(a - last) else a
        days.append(last)
    return np.array(days, np.int64)


def _weighted(weights: dict[str, float], terms: dict[str, np.ndarray]) -> np.ndarray:
    return sum(np.nan_to_num(terms[name]) * weight for name, weight in weights.items())


def score_lines(lines: pd.DataFrame, state: SeriesState) -> tuple[pd.DataFrame, SeriesState]:
    """Score the next lines of one file.

    A line that was seen before is left out. One that arrives after later lines of its file is returned
    without a score, as the scores after it are given already.
    """
    lines = lines.drop_duplicates("row_pos").sort_values("row_pos")
    positions = lines["row_pos"].to_numpy()
    late = lines[np.isin(positions, state.absent)]
    lines = lines[positions > state.last_pos]
    last_pos = max(state.last_pos, positions.max())
    skipped = np.append(np.array(state.absent, np.int64), np.arange(state.last_pos + 1, last_pos + 1))
    state = state._replace(last_pos=int(last_pos), absent=np.setdiff1d(skipped, positions).tolist())
    late = late.assign(day=_days(late["early"].to_numpy(), late["late"].to_numpy(), state.last_day), cii_raw=np.nan, live_score=np.nan)
    if lines.empty:
        return late, state

    days = _days(lines["early"].to_numpy(), lines["late"].to_numpy(), state.last_day)
    before = pd.DataFrame(np.reshape(np.array(state.recent, float), (-1, len(RECENT))), columns=list(RECENT))
    recent = pd.concat([before, lines[list(RECENT)].astype(float)], ignore_index=True)
    recent["RH"] = recent["RH"].ffill()
    terms = {name: values[len(before):] for name, values in window_terms(recent).items()}

    doy = pd.to_datetime(days, unit="D").dayofyear.to_numpy()
    normals = np.reshape(np.array(state.normals), (4, DAYS_OF_YEAR))
    terms["t_anomaly"] = _anomaly(recent["T"].to_numpy()[len(before):], doy - 1, normals[0], normals[1])
    terms["rh_anomaly"] = _anomaly(recent["RH"].to_numpy()[len(before):], doy - 1, normals[2], normals[3])
    terms["transition"] = np.sin(4 * np.pi * doy / 365.25) ** 2
    parts = {"thermal": index.THERMAL_WEIGHTS, "moisture": index.MOISTURE_WEIGHTS,
             "regime": index.REGIME_WEIGHTS, "seasonal": index.SEASONAL_WEIGHTS}
    raw = _weighted(index.INDEX_WEIGHTS, {part: _weighted(weights, terms) for part, weights in parts.items()})

    low = np.minimum.accumulate(np.append(state.low, raw))[1:]
    high = np.maximum.accumulate(np.append(state.high, raw))[1:]
    score = np.divide(raw - low, high - low, out=np.full(len(raw), np.nan), where=high > low) * 100
    state = state._replace(last_day=int(days[-1]), low=float(low[-1]), high=float(high[-1]),
                           recent=recent[-BACK:].to_numpy().ravel().tolist(), normals=normals.ravel().tolist())
    scored = lines.assign(day=days, cii_raw=raw, live_score=score)
    return (pd.concat([late, scored]) if len(late) else scored), state


class LiveScorer(StatefulProcessor):
    """Keeps one SeriesState for each file."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.series = handle.getValueState("series", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state = SeriesState(*self.series.get()) if self.series.exists() else SeriesState()
        scored, state = score_lines(pd.concat(rows), state)
        self.series.update(tuple(state))
        scored = scored.assign(date=pd.to_datetime(scored["day"], unit="D").dt.date)
        yield scored[["station_id", "file_id", "row_pos", "date", "cii_raw", "live_score"]]

    def close(self) -> None:
        pass


def live_scores(daily: DataFrame) -> DataFrame:
    """The live score of every dated line of a stream of daily lines."""
    lines = with_date_candidates(daily).where("_date_early IS NOT NULL").withColumns({m: finite_or_null(m) for m in MEASURES})
    lines = repair_row_local(lines).select(
        "station_id", "file_id", "row_pos", F.unix_date("_date_early").alias("early"), F.unix_date("_date_late").alias("late"),
        "T", "RH", "Precipitation", (F.col("Tmax") - F.col("Tmin")).alias("temp_range"), saturation_vapor_pressure(F.col("T")).alias("e_sat"))
    return lines.groupBy("file_id").transformWithStateInPandas(LiveScorer(), SCORES, outputMode="Append", timeMode="None")


def run_live_scores(spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every daily line available at ``source`` (folder or glob), then stop. Returns all scores so far.

    A restart from ``checkpoint`` reads new input files only and goes on with the state of each file.
    """
    reader = spark.readStream.schema(DAILY_OBS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    # State of this kind needs RocksDB; a query keeps the setting it was started with.
    spark.conf.set(provider, ROCKSDB)
    try:
        query = (live_scores(reader.parquet(source)).writeStream.format("parquet").outputMode("append")
                 .option("path", out_path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(provider, before)
    query.awaitTermination()
    return spark.read.schema(SCORES).parquet(out_path)
