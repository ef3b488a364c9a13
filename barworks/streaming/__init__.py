"""Structured Streaming jobs: file streams of responses and extract lines,
run to completion with ``availableNow`` triggers and checkpoints so that a
stopped job resumes where it left off."""
