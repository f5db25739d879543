"""Readers and writers: files, JDBC, catalog tables and views."""
