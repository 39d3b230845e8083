"""End-to-end jobs and ready-made queries over the feed tables."""
