"""Bronze layer: the landing zone and append-only storage of all raw data, exactly as received."""
