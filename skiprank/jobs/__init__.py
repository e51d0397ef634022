"""Job entry points that read input paths, publish outputs and return their main result.

Each job publishes to named subdirectories of its ``output`` directory; see ``sources.plain_files``
and ``sources.snapshots``.
"""
