"""functions of plantcast."""
