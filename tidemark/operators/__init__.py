"""Reusable DataFrame operators.

Every operator takes and returns DataFrames, starts no session and runs no
action, so Catalyst sees one plan from the scan to the sink.
"""
