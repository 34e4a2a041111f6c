"""The questions as DataFrame-to-DataFrame operators over a ``flights`` table."""
