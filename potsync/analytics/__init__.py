"""Process metrics from the wide table: current distribution, surges, energy and rollups."""
