"""Reusable DataFrame operators: lookups through the zone table, arg-max with ties, top-k cuts."""
