"""jobs of plantcast."""
