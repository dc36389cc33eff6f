"""Sources and sinks: staged tables, CSV export files, messages, JDBC and published reports."""
