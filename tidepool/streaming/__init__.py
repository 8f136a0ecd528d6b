"""Structured Streaming jobs: sources to transforms to checkpointed sinks.

The transforms are the ``*_of`` cores of ``tidepool.plans``; only the source, the output
mode, the trigger and the sink differ from the static jobs.
"""
