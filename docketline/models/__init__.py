"""Models trained on the master dataset: case duration, appeals, weekly filings and anomalous case histories."""
