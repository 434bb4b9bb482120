"""Sources and sinks: input datasets, topics, stored tables and scratch folders."""
