"""Patent citation analysis: locality, sampling, delivery ingestion and graph metrics.

``patents`` follows ``schemas.PATENTS_SCHEMA`` and ``citations`` follows ``schemas.CITATIONS_SCHEMA``.
Either may contain nulls and duplicate rows, and a citation may reference unknown patents.
"""
