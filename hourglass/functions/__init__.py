"""Column-level building blocks: JSON codecs, time parsing, text rendering, tokens, draws."""
