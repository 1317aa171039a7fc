"""Licence plates recognised in photos: sightings, the four indexes, lookups and vehicle locations.

``scans`` follows ``schemas.SCANS_SCHEMA`` and ``requests`` follows ``schemas.INDEX_REQUESTS_SCHEMA``.
Plates, filenames and digests are always compared exactly, with no trimming or case folding.
"""
