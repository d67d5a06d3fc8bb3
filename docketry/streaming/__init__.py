"""Structured Streaming jobs that update warehouse tables as files arrive.

Records can arrive months late and must still be processed, so no job uses a watermark. Results are independent
of arrival order, micro-batch boundaries and restarts.
"""
