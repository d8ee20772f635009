"""Job run events and reports: outcomes, durations, and input and output datasets."""
