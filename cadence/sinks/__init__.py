"""Writers, load patterns and merges."""
