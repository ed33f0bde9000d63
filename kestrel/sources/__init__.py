"""Readers and writers: positional text, typed and quoted CSV, catalog tables, and the
report, prediction and ROC sinks."""
