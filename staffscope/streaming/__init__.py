"""Structured Streaming jobs that update results incrementally between full refreshes.

No job uses a watermark, because reports and revisions can arrive years late and must still be counted.
"""
