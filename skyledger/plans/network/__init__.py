"""Graph analysis of airports and aircraft identities."""
