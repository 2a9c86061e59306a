"""Readers: declared-schema table scans, the cluster registry, the roster, landed
listings, printed reports and the two archived log formats."""
