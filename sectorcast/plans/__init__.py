"""Batch analyses of the forecast feeds, organised by the team that uses them."""
