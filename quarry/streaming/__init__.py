"""Structured Streaming jobs: landed files processed in micro-batches with
checkpointed progress and exactly-once, versioned outputs."""
