"""linkloom package."""
