"""Streaming jobs that update results incrementally as deliveries arrive.

Vendors send rows years late and also resend them, so no stream uses a watermark and late data is never dropped.
Each stream keeps a checkpoint next to its output and resumes from it with exactly-once semantics.
"""
