"""Zero-lateness replay rules and the Structured Streaming report jobs."""
