"""Sources and sinks: HTTP fetch, response parsing, the lake and the warehouse."""
