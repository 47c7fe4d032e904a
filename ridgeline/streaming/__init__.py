"""Structured Streaming jobs for incoming files and the update feed.

Each job stores its tables and stream checkpoint in one output folder, and resumes from there on
restart. Saves can arrive months late and must still be processed, so no job sets a watermark;
instead, state is kept small and off-heap.
"""
