"""Sources and sinks: table schemas, the Dataset bundle, readers, SQL views and report writers."""
