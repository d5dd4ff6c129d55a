"""DataFrame -> DataFrame operators over envelopes, decoded telemetry and the archive."""
