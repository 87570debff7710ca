"""Structured Streaming jobs: automatic-station telemetry and arriving daily deliveries."""
