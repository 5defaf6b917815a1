"""Structured Streaming jobs: the sensor stream job, its raw and daily branches, the late channel and the balance."""
