"""Parse raw exports into normalised lines with their payment references and keys."""
