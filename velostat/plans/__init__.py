"""Jobs composed from the operators, and entry points over a folder of stored
tables (``trips``, ``trip_lines``, ``registry``, ``retention_state``)."""
