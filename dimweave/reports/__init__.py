"""Read-only audits and metrics for the feeds, rules and stored dimensions."""
