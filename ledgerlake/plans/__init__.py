"""Query plans over the ledger: models, marts, reports, audits, loads and jobs."""
