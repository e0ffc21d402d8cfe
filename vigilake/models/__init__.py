"""Models trained on historical records for triage and anomaly detection."""
