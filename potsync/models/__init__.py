"""Anode current and pot voltage models, fitted on the full wide table."""
