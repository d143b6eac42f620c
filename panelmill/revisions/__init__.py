"""Apply revisions to the silver panel and track its version history."""
