"""Readers and writers: the service's tables, landed basket files and the points store."""
