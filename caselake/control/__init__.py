"""Load control: the file ledger, manifests and readiness checks."""
