"""orderlens.sinks."""
