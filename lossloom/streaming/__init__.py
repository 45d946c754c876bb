"""Structured Streaming jobs over claim messages, settlements and raw CSV lines.

Each job stores its checkpoint and tables in its own directory and resumes from there on restart.
Without an ``interval`` it processes all available input and returns its result. With a trigger
interval such as ``"1 minute"``, it runs until it is stopped.
"""
