"""Sources and sinks: input tables, remote hosts, files on shared storage and output tables."""
