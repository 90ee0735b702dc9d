"""DataFrame operators: credit reports, decision rules, orders, telemetry and metric series."""
