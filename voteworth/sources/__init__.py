"""Sources and sinks: reading, landing and writing tables."""
