"""Individual steps of the campaign and export pipelines, each run over full tables.

They use the same expressions as the full jobs, and help trace where a row was dropped or a value
was changed before delivery.
"""
