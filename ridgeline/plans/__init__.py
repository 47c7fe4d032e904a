"""Roof tables and reports, defined as DataFrame transformations that write no output."""
