"""Readers and writers at the edges: the topic, the raw event table, JDBC, published marts."""
