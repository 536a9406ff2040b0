"""Traffic statistics by map cell, airport, route and aircraft type."""
