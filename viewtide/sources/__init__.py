"""Readers and writers for logs, tables, Avro files, framed messages and Kafka topics."""
