"""End-to-end plans: stage composition, full loads, incremental refresh and job entry points."""
