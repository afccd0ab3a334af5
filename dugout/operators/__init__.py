"""DataFrame-to-DataFrame building blocks: filters, counts, duplicates, versions, statistics."""
