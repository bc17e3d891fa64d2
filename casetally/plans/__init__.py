"""Report plans: prepared tables and the dashboard, team, snapshot,
exploratory, workload and data-quality reports built on them."""
