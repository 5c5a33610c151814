"""Readers and writers: captured tables, stored snapshot files, snapshot stores."""
