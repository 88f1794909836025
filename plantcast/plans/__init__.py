"""plans of plantcast."""
