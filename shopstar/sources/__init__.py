"""Sources and sinks: delivered feeds, CSV landing, staging, the versioned warehouse store, JDBC."""
