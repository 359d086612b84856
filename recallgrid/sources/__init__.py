"""Sources and sinks: table folders, stores, landed workbooks."""
