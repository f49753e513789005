"""Structured Streaming jobs that update tables with exactly-once semantics across restarts.

None of them uses a watermark: corrections may arrive years late, and a single far-future order
timestamp would make every other row look late.
"""
