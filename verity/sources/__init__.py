"""Where data comes from and goes to: table resolution by three-part name,
daily slices, rule config, catalog and suites, staging with schema checks,
versioned partitions and the append-only result log."""
