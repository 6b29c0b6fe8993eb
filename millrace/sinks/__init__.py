"""Writers for CSV, text, key/value text, hourly text buckets and blob tables."""
