"""Silver layer: validated, typed rows deduplicated by business key, with a quarantine for invalid rows."""
