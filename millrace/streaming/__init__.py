"""Structured Streaming jobs. Each runs a file stream to completion (``availableNow``) from its own checkpoint, so a
second run resumes where the first stopped, and reads its outputs back as a DataFrame."""
