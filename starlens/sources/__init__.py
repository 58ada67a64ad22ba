"""Sources and sinks: review tables, landed review files, published tables."""
