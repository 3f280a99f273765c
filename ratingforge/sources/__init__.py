"""Readers and writers: raw tables, files, exports, chunk conversion, JDBC and the model store."""
