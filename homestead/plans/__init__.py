"""End-to-end jobs over a folder of registry, feed and log tables."""
