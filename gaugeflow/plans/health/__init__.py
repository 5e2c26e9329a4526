"""Fleet health monitoring: device status, reporting gaps, sensor faults and degradation."""
