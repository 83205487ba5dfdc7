"""DataFrame operators: column shaping, recoding, relations, dense IDs, events, checks and clusters."""
