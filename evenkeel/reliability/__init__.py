"""Model reliability: incidents, service level objectives (SLOs) and failure risk."""
