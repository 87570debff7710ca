"""Column expressions: dates, measure cleaning, repairs, row-local features and frame helpers."""
