"""Data quality audits for the tag catalog, the readings feed and the loaded table."""
