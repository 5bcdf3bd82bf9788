"""Writers for CSV results, text reports and persistent tables. All are safe to rerun."""
