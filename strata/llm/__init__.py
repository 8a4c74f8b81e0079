"""Jobs that turn a crawl into training data: scoring, deduplication, decontamination,
secret scans, packing and token files. Nothing else in the library imports this package."""
