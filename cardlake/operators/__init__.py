"""Generic DataFrame operators: latest row per key, trailing averages and
deviation tests, data checks, sketches and the as-of join."""
