"""Named jobs: each reads the telemetry tables from a folder and returns its result DataFrame."""
