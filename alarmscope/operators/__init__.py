"""DataFrame operators: typed records, counts, running counts, series, envelopes, graphs, models."""
