"""Jobs that turn a document corpus into training data: quality, duplicates, leaks, tokens, shards."""
