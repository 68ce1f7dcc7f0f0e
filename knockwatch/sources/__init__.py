"""Sources and sinks: input tables, logs, Kafka topics and stored tables."""
