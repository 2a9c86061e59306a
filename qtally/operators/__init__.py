"""DataFrame -> DataFrame operators: parsing and classifying jobs, usage aggregation,
zero-fill, reports, rollups, audits and analytics."""
