"""Jobs that update stored tables incrementally from the change feeds instead of rebuilding them."""
