"""End-to-end jobs composed from the operators: the feature table, its ranking and exports."""
