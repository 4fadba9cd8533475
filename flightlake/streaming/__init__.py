"""Structured Streaming jobs that keep tables current while flights and updates arrive.

Reports come weeks late and some are dated years ahead, so a watermark would lose rows, and a state
store without one would grow for ever. What a job must remember is therefore in tables filed by
day, of which a batch reads and writes only the days that it touches.
"""
