"""Sources and sinks: the universe, landed bars, the stored price table, exports."""
