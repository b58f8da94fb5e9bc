"""Multi-table plans: ingest, report sections and the whole report."""
