"""Readers and writers: table folders, config text, the audit and control stores, JDBC and the lake."""
