"""Where data comes from and goes to: stored tables, the ride topic, sinks."""
