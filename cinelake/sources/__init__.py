"""Sources and sinks: raw exports, daily batch folders and stored tables."""
