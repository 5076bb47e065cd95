"""DataFrame operators for cleaning, profiling, encoding, fold assignment, scoring and blending."""
