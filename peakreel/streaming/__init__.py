"""Structured Streaming versions of the incremental jobs (see ``peakreel.streaming.jobs``)."""
