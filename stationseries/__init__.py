"""Distributed cleaning, feature engineering and instability scoring of daily weather series.

Every job is a lazy Spark DataFrame transform. A *series* is the run of daily lines of one
delivered file (or, for station-level jobs, one station's merged days); all window work is
partitioned by series and by chunks of each series, so no single series has to fit in one task.
"""

__version__ = "0.1.0"
