"""PII detection and redaction using only built-in Spark functions.

High-recall generators produce overlapping candidates (``candidates``). Boosted trees (``boosting``)
score each on its format and context (``features``), and calibrated thresholds select what is redacted
(``detector``). Each document's candidates stay in an array column, so detection is a projection
with no shuffle. The expressions are written as SQL strings, which are better suited to nested lambdas.
"""
