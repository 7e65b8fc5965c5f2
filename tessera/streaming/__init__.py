"""Structured Streaming forms of the jobs: file-watching sources, exactly-once sinks, stream joins."""
