"""Column expressions: ID codecs and log-field cleaning."""
