"""Table-level jobs built from the column expressions in :mod:`stationseries.functions`."""
