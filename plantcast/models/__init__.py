"""models of plantcast."""
