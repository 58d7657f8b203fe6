"""Build and store the user, geo and page dimensions, and join events to them."""
