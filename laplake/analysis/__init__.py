"""Analyses of laps, races, race control, weather and championships."""
