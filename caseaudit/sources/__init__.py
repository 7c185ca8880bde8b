"""Sources and sinks: declared-schema table reads, SQL files, dated report snapshots."""
