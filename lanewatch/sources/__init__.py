"""Data input and output: tables, folders, Kafka topics, replays and sinks."""
