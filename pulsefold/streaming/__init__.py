"""Structured Streaming jobs.

Each function returns an unstarted stream writer. Pass it to `runner.drain` to process the available
data and stop, or set your own checkpoint and trigger to run it continuously. No job drops late
data, and all resume after a restart without losing or duplicating rows.
"""
