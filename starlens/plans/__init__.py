"""Whole jobs composed from the operators: the batch trust job and its variants,
landed-file loads, and one runnable job per output over a folder of review tables."""
