"""Flight tracks reconstructed from position reports."""
