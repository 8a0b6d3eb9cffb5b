"""Analyses of the car and position samples, the two largest feeds."""
