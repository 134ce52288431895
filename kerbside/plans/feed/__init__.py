"""Batch jobs on the feed of newly reported, corrected and withdrawn values."""
