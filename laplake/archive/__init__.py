"""Flat archive format for exchanging data with single-machine tools.

Each series has a directory named after its id, containing one Parquet *entry* per artifact, such as
``202301FP1_laps.parquet`` or ``2023_schedule.parquet``. An entry is a file or a directory of files.
"""
