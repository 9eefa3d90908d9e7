"""Output sinks: catalog tables, relational databases and text reports."""
