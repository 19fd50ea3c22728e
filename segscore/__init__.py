"""Segment-and-score analytics on Spark for flat tables with a binary outcome.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``kernels`` the numerical routines that some operators run on executors, and ``sources`` the readers
and writers. ``plans`` and ``streaming`` contain the jobs that predict student course completion.
"""
