"""Sources and sinks: file readers, layer writers, catalog registration, appends."""
