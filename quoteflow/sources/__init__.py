"""Readers and writers: landed tables, keyed logs, published outputs, Avro."""
