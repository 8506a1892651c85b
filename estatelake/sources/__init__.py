"""Sources and sinks: lake tables, bronze archive, listing dumps, message streams and the warehouse."""
