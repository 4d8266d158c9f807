"""Structured Streaming jobs.

Court updates arrive weeks late and out of order, so no job uses a watermark: late data is never dropped,
and results are corrected as it arrives. Final results are independent of micro-batch boundaries,
arrival order and restarts.
"""
