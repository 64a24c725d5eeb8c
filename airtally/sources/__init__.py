"""Data sources and sinks: the remote API, landed responses, files and catalog tables."""
