"""operators of plantcast."""
