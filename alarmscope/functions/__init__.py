"""Column expressions: payload parsing, event times and hour labels, topic codecs."""
