"""The continuous service: completed-poll markers arrive as a stream, and every micro-batch
turns the newly completed polls into samples, outages and refreshed tiers."""
