"""DataFrame-to-DataFrame transformations of match telemetry and run logs."""
