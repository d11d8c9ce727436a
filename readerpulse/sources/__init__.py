"""Source table readers and output table writers."""
