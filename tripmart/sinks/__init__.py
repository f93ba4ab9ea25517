"""Outputs: sharded key/value text, headerless CSV, copies of file sets, JDBC tables."""
