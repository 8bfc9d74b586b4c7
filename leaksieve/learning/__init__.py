"""Models trained on the golden set and on human decisions."""
