"""streaming of plantcast."""
