"""DataFrame operators: record validation, charge totals, keyed-table maintenance, reports, analytics."""
