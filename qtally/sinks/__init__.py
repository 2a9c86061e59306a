"""Writers: result tables, versioned tiers with commit records, text logs and JDBC."""
